"""Ingest exported CSV lines into a raw table, quarantining invalid files and lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.operators.joins import lookup_join
from mealmile.operators.ordering import running_totals
from mealmile.schemas import BIGINT, STRING, schema_of
from mealmile.sources.csv_files import scan_lines
from mealmile.sources.raw_export import (
    extract_file_data_lines,
    extract_table_data_lines,
    check_headers,
    parse_lines,
)
from mealmile.sources.storage import materialize, scratch_scope
from mealmile.sources.tables import table_path, write_table

_RECORDS_SCHEMA = schema_of(
    file_name=STRING,
    line_no=BIGINT,
    **schemas.SOURCE_TYPES,
    reason=STRING,
    line_text=STRING,
    outcome=STRING,
)


@scratch_scope()
def ingest_files(
    spark: SparkSession, export: str | list[str], output_dir: str
) -> DataFrame:
    """Like `ingest_lines`, but for a folder or list of CSV files with headers; reads them twice."""
    headers, data_lines = extract_file_data_lines(scan_lines(spark, export))
    write_table(headers, output_dir, "file_headers")
    _write_validated_records(data_lines, output_dir)
    return read_accepted_records(spark, output_dir)


@scratch_scope()
def ingest_lines(
    lines: DataFrame, output_dir: str, only_files: DataFrame | None = None
) -> DataFrame:
    """Validate every file and line, overwrite any previous results and return the accepted records.

    `file_headers` records which files were rejected. The raw table and the quarantine are the two
    `outcome` partitions of `raw_records`, so the export is parsed in one pass and both are written
    in one commit. If given, `only_files` limits ingestion to those files.
    """
    headers = check_headers(lines)
    if only_files is not None:
        headers = headers.join(only_files, "file_name", "left_semi")
    headers = write_table(headers, output_dir, "file_headers")
    _write_validated_records(extract_table_data_lines(lines, headers), output_dir)
    return read_accepted_records(lines.sparkSession, output_dir)


def _write_validated_records(data_lines: DataFrame, output_dir: str) -> None:
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("refused")
    validated = parse_lines(data_lines).withColumn("outcome", outcome)
    write_table(
        validated, output_dir, "raw_records", partition_by="outcome", rebalance=False
    )


def read_accepted_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the raw table: each accepted record's file name, line number and 20 source columns."""
    records = _stored(spark, output_dir, "accepted")
    return records.select("file_name", "line_no", *schemas.SOURCE_COLUMNS)


def read_rejected_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the quarantine: each rejected line's file name, line number, reason and text."""
    lines = _stored(spark, output_dir, "refused")
    return lines.select("file_name", "line_no", "reason", "line_text")


def with_source_sequence(records: DataFrame) -> DataFrame:
    """Replace file name and line number with a `src_seq` in that order, without sorting records."""
    line_counts = records.groupBy("file_name").agg(F.max("line_no").alias("lines"))
    end_offsets = running_totals(line_counts, ["file_name"], {"end": F.col("lines")})
    start_offsets = end_offsets.select(
        "file_name", (F.col("end") - F.col("lines")).alias("start")
    )
    with_offsets = lookup_join(
        records, materialize(start_offsets), ["file_name"], "inner"
    )
    src_seq = (F.col("start") + F.col("line_no")).alias("src_seq")
    return with_offsets.select(src_seq, *schemas.SOURCE_COLUMNS)


def _stored(spark: SparkSession, output_dir: str, outcome: str) -> DataFrame:
    records = spark.read.schema(_RECORDS_SCHEMA).parquet(
        table_path(output_dir, "raw_records")
    )
    return records.filter(F.col("outcome") == outcome)
