"""Strict parser for the delivery export: each line yields a typed record or a rejection reason.

Spark's CSV reader tolerates malformed quoting and fails the whole job on a single bad header,
so the export is read as text lines and validated with column expressions instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.functions.numbers import parse_integer, parse_number
from mealmile.operators.joins import lookup_join
from mealmile.operators.stages import add_optimizer_barrier
from mealmile.sources.storage import materialize

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field is either quoted, with inner quotes escaped as "", or does not start with a quote.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_VALID_QUOTING_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_PARSERS = {schemas.DOUBLE: parse_number, schemas.INT: parse_integer}


def check_headers(lines: DataFrame) -> DataFrame:
    """Return `header_line` (the first non-empty line) and `header_ok` for each non-empty file."""
    first_lines = lines.groupBy("file_name").agg(F.min("line_no").alias("opening_line"))
    joined_df = lookup_join(lines, materialize(first_lines), ["file_name"], "inner")
    text = _strip_carriage_return(F.col("line_text"))
    has_bom = (F.col("line_no") == F.col("opening_line")) & text.startswith(
        BYTE_ORDER_MARK
    )
    stripped_df = joined_df.withColumn(
        "text", F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)
    )
    return (
        stripped_df.filter(F.col("text") != "")
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_line"),
            F.min_by(F.col("text") == schemas.EXPORT_HEADER, "line_no").alias(
                "header_ok"
            ),
        )
    )


def extract_table_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return distinct non-empty lines, excluding valid headers, with their file's `header_ok`."""
    return _filter_data_lines(
        lookup_join(lines, headers, ["file_name"], "inner")
    ).distinct()


def extract_file_data_lines(scanned_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the header checks and data lines for files read with `scan_lines`.

    This is the file-based equivalent of `check_headers` and `extract_table_data_lines`. One pass
    finds each split's line count and first line, and a window per file derives the line numbers and
    validates the header. The lines are already unique, so they need no shuffle. The reader has
    already stripped any byte-order mark.
    """
    text = _strip_carriage_return(F.col("line_text"))
    position = F.col("_position")
    split_stats = scanned_lines.groupBy("_file", "_offset").agg(
        F.count("*").alias("lines"),
        F.max(position).alias("last"),
        F.min(F.when(text != "", position)).alias("first_content"),
        F.min(F.when(text == schemas.EXPORT_HEADER, position)).alias("first_header"),
    )
    file_window = Window.partitionBy("_file")
    split_id = F.xxhash64("_file", "_offset")
    split_stats = split_stats.withColumn(
        "shift", F.sum("lines").over(file_window.orderBy("_offset")) - F.col("last")
    )
    first_content_line, first_header_line = (
        F.min(F.col(column) + F.col("shift")).over(file_window)
        for column in ("first_content", "first_header")
    )
    header_columns = {
        "header_line": first_content_line,
        "header_ok": first_content_line.eqNullSafe(first_header_line),
    }
    split_stats = materialize(
        split_stats.withColumns({"split": split_id, **header_columns})
    )
    line_offsets = materialize(split_stats.select("split", "shift", *header_columns))
    lines = lookup_join(
        scanned_lines.withColumn("split", split_id), line_offsets, ["split"], "inner"
    )
    lines = lines.withColumns(
        {"file_name": F.col("_file"), "line_no": position + F.col("shift")}
    )
    headers = split_stats.filter("_offset = 0").select(
        F.col("_file").alias("file_name"), *header_columns
    )
    return headers.dropna(), _filter_data_lines(lines)


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    is_header = F.col("header_ok") & (F.col("line_no") == F.col("header_line"))
    after_header = lines.filter((F.col("line_no") >= F.col("header_line")) & ~is_header)
    return after_header.filter(~F.col("line_text").isin("", "\r"))


def parse_lines(data_lines: DataFrame) -> DataFrame:
    """Parse and validate data lines, returning one row per line.

    A valid record has its 20 typed source columns and a null `reason`. A rejected line has a
    `reason` and its `line_text`. All lines of a file without the expected header are rejected.
    """
    data_lines = data_lines.withColumn(
        "text", _strip_carriage_return(F.col("line_text"))
    )
    data_lines = data_lines.withColumn("fields", _split_fields(F.col("text")))
    raw_columns = {
        name: F.nullif(F.get("fields", position), F.lit(""))
        for position, name in enumerate(schemas.SOURCE_COLUMNS)
    }
    numeric_columns = {
        name: _PARSERS[dtype](F.col(name))
        for name, dtype in schemas.SOURCE_TYPES.items()
        if dtype in _PARSERS
    }
    reject_reason = F.coalesce(
        F.when(~F.col("header_ok"), "bad_header"),
        F.when(F.col("field_count").isNull(), "bad_quoting"),
        F.when(F.col("field_count") != len(raw_columns), "wrong_field_count"),
        *(
            F.when(F.col(f"has_{name}") & F.isnull(name), f"bad_{name}")
            for name in numeric_columns
        ),
    )
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text")).alias(
        "line_text"
    )
    return (
        data_lines.withColumns({**raw_columns, "field_count": F.array_size("fields")})
        .transform(add_optimizer_barrier, "split")
        .withColumns(
            {f"has_{name}": F.isnotnull(name) for name in numeric_columns}
            | numeric_columns
        )
        .withColumn("reason", reject_reason)
        .select("file_name", "line_no", *raw_columns, "reason", rejected_text)
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _split_fields(text: Column) -> Column:
    """Split a line into unquoted fields, returning null if its quoting is malformed."""

    def unquote(field):
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(_VALID_QUOTING_PATTERN), F.transform(raw_fields, unquote)
    )
