"""Read and write CSV folders with headers, preserving values and row order between jobs."""

import csv
import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealmile.functions.text import quote_identifier
from mealmile.operators.integrity import union_all
from mealmile.operators.joins import lookup_join
from mealmile.operators.ordering import running_totals
from mealmile.operators.stages import estimated_bytes, first_row_per_partition
from mealmile.session import clone_session
from mealmile.sources.csv_types import infer_schema, cast_to_schema
from mealmile.sources.storage import escape_glob, materialize

# RFC 4180 quoting that preserves whitespace, carriage returns and NUL characters.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Part file numbers have five digits, so file names sort in row order only up to this limit.
MAX_ORDERED_FILES = 100_000

# Multiline CSV is not splittable, so limit each file to about this much of the Parquet input.
STORED_BYTES_PER_FILE = 32 * 2**20

# Spark reads both an empty field and "" as null unless `nullValue` is set to something else.
# Unicode noncharacters are reserved for this kind of internal use.
_NULL_SENTINEL = chr(0xFDD0) + "null" + chr(0xFDD1)

# Set the file open cost to the maximum partition size so that each file gets its own partition.
_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def write_csv(df: DataFrame, path: str, order_by: str | None = None) -> None:
    """Overwrite a CSV folder, writing nulls as empty fields and empty strings as "".

    With `order_by`, rows are sorted by that column across and within files, and the column is
    dropped. The file count then depends on the estimated size of `df`, which should be a stored
    table.
    """
    if order_by:
        num_files = math.ceil(estimated_bytes(df) / STORED_BYTES_PER_FILE)
        num_files = max(num_files, df.sparkSession.sparkContext.defaultParallelism)
        partitioned_df = df.repartitionByRange(
            min(num_files, MAX_ORDERED_FILES), order_by
        )
        df = partitioned_df.sortWithinPartitions(order_by).drop(order_by)
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=0).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    row_number: str | None = None,
    keep_empty_text: bool = False,
    own_files: bool = False,
) -> DataFrame:
    """Read a CSV file or folder by column position, failing on records that do not match `schema`.

    Without a schema, column names come from the header and types are inferred. Set `own_files` for
    files written by `write_csv`: given a schema, they are parsed directly without a header scan.
    See `read_csv_fields` for the other arguments.
    """
    if own_files and schema:
        records = _csv_reader(spark, keep_empty_text).csv(path, schema=schema)
        if not row_number:
            return records
        return _number_records(
            records.select("*", *_source_position_columns()), row_number
        )
    raw_df = read_csv_fields(
        spark, path, schema and schema.names, row_number, keep_empty_text
    )
    return cast_to_schema(raw_df, schema or infer_schema(raw_df, [row_number]), path)


def read_csv_fields(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str] | None = None,
    row_number: str | None = None,
    keep_empty_text: bool = False,
    parsed: Observation | None = None,
) -> DataFrame:
    """Read CSV fields as strings, named positionally by `column_names` or by each file's header.

    Records may end in LF or CRLF, and line breaks inside quotes are preserved. `row_number` names
    a leading column that numbers the records from 1, ordered by file name and position in the file.
    Empty strings are read as null unless `keep_empty_text` is set. The `parsed` observation reports
    a `rows` count once the files have been parsed, which happens eagerly with `row_number`.
    """
    records = union_all(
        _read_file_group(
            spark, paths, header, column_names, keep_empty_text, placed=bool(row_number)
        )
        for header, paths in _group_files_by_header(spark, path).items()
    )
    if parsed:
        records = records.observe(parsed, F.count("*").alias("rows"))
    return _number_records(records, row_number) if row_number else records


def scan_lines(
    spark: SparkSession, paths: str | list[str], by_file: bool = False
) -> DataFrame:
    """Read each line as `line_text`, along with its `_file`, split `_offset` and `_position`.

    Positions are consecutive within a split. The scan uses a cloned session with fixed file split
    settings, so positions are the same on every pass even if the executor count changes. With
    `by_file`, each file is read by its own task.
    """
    split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    lines = clone_session(
        spark, _TASK_PER_FILE_CONF if by_file else split_conf
    ).read.text(paths, lineSep="\n")
    return lines.select(F.col("value").alias("line_text"), *_source_position_columns())


def _csv_reader(spark: SparkSession, keep_empty_text: bool) -> DataFrameReader:
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.option("nullValue", _NULL_SENTINEL) if keep_empty_text else reader


def _source_position_columns() -> list:
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_offset"),
        F.monotonically_increasing_id().alias("_position"),
    ]


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group input paths by header line, which identifies both the columns and the line ending."""
    first_lines = first_row_per_partition(scan_lines(spark, path, by_file=True))
    file_headers = first_lines.filter("_offset = 0").select(
        "_file", F.col("line_text").alias("header")
    )
    headers = [row.header for row in file_headers.select("header").distinct().take(2)]
    if not headers:
        raise FileNotFoundError(f"{path} holds no CSV file with a header")
    if len(headers) == 1:
        return {headers[0]: [path]}
    file_groups = sorted(
        file_headers.groupBy("header").agg(F.collect_list("_file")).collect()
    )
    return {
        header: [escape_glob(unquote(uri)) for uri in uris]
        for header, uris in file_groups
    }


def _read_file_group(
    spark: SparkSession,
    paths: list[str],
    header: str,
    column_names: Sequence[str] | None,
    keep_empty_text: bool,
    placed: bool,
) -> DataFrame:
    """Read files that share a header, adding source position columns if `placed` is set.

    The trailing CR is stripped here because Spark's CRLF handling would also rewrite quoted values.
    """
    column_names, is_crlf = column_names or next(csv.reader([header])), header.endswith(
        "\r"
    )
    reader = _csv_reader(spark, keep_empty_text)
    if is_crlf:
        reader = reader.option("comment", "\r")
    raw_df = reader.csv(
        paths, schema=", ".join(f"field_{i} string" for i in range(len(column_names)))
    )
    *fields, last_field = map(F.col, raw_df.columns)
    if is_crlf:
        last_field = F.when(
            last_field != "\r", F.regexp_replace(last_field, r"\r\z", "")
        )
    aliased_fields = [
        field.alias(name) for field, name in zip([*fields, last_field], column_names)
    ]
    return raw_df.select(
        *aliased_fields, *(_source_position_columns() if placed else [])
    )


def _number_records(records: DataFrame, output_column: str) -> DataFrame:
    """Number records in source order by adding a per-file offset, which avoids sorting them."""
    columns = [
        quote_identifier(column)
        for column in records.columns[:-3]
        if column != output_column
    ]
    materialized_df = materialize(records.drop("_offset"))
    file_stats = materialized_df.groupBy("_file").agg(
        F.max("_position").alias("last"), F.count("*").alias("rows")
    )
    running_counts = running_totals(file_stats, ["_file"], {"end": F.col("rows")})
    offsets = materialize(
        running_counts.select("_file", (F.col("end") - F.col("last")).alias("_shift"))
    )
    row_number = (F.col("_position") + F.col("_shift")).alias(output_column)
    return lookup_join(materialized_df, offsets, ["_file"], "inner").select(
        row_number, *columns
    )
