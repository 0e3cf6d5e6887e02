"""Raw export audits: unparseable values, column types, duplicate orders and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.functions.nulls import all_not_null
from mealmile.functions.numbers import null_if_nan, parse_integer, parse_number
from mealmile.functions.times import is_valid_time, parse_date
from mealmile.operators.cleaning import map_columns
from mealmile.operators.dedupe import first_per_key
from mealmile.operators.repair import repair_text, normalize_text

# The export's string columns, grouped by the type they should parse as.
COLUMNS_BY_EXPECTED_TYPE = {
    "number": (
        "delivery_person_age",
        "delivery_person_ratings",
        "multiple_deliveries",
        "time_taken_min",
    ),
    "date": ("order_date",),
    "time": ("time_orderd", "time_order_picked"),
}

# The data type to infer per value type, narrowest first, and the percentage that must parse as it.
SUGGESTED_TYPES = {"integer": "int", "number": "double", "date": "date", "time": "time"}
TYPE_MAJORITY_PCT = 95

_PARSE_CHECKS = {
    "integer": lambda text: parse_integer(text).isNotNull() & ~text.contains(" "),
    "number": lambda text: parse_number(text).isNotNull(),
    "date": lambda text: parse_date(text).isNotNull(),
    "time": is_valid_time,
}


def normalize_records(raw: DataFrame) -> DataFrame:
    """Select `src_seq` and the source columns, with strings trimmed and missing values as null."""
    double_columns = [
        name for name, dtype in schemas.SOURCE_TYPES.items() if dtype == schemas.DOUBLE
    ]
    records = normalize_text(raw.select("src_seq", *schemas.SOURCE_COLUMNS))
    return map_columns(records, double_columns, null_if_nan)


def find_unparseable_values(raw: DataFrame) -> DataFrame:
    """Count each value that fails to parse as its column's expected number, date or time type."""
    columns = [name for names in COLUMNS_BY_EXPECTED_TYPE.values() for name in names]
    unpivoted = repair_text(raw.select("src_seq", *columns)).unpivot(
        "src_seq", columns, "column_name", "bad_value"
    )
    is_parseable = F.coalesce(
        *(
            F.when(
                F.col("column_name").isin(*names),
                _PARSE_CHECKS[value_type](F.col("bad_value")),
            )
            for value_type, names in COLUMNS_BY_EXPECTED_TYPE.items()
        )
    )
    # Checking inside the aggregation parses each distinct value once instead of once per row.
    by_value = unpivoted.filter(all_not_null("bad_value")).groupBy(
        "column_name", "bad_value"
    )
    return by_value.agg(
        F.when(~is_parseable, F.count("*")).alias("row_count"),
        F.min("src_seq").alias("first_seq"),
    ).filter(all_not_null("row_count"))


def infer_column_types(raw: DataFrame) -> DataFrame:
    """Count each string column's values that parse as each type, and infer the column's type."""
    columns = list(schemas.SOURCE_TEXT_COLUMNS)
    unpivoted = repair_text(raw.select(*columns)).unpivot(
        [], columns, "column_name", "text"
    )
    # Strings that sort after the digits match none of the types. Collapsing them into one value
    # keeps IDs and free text out of the shuffle; the rest are parsed once per distinct value.
    collapsed_text = (
        F.when(F.col("text") >= ":", "text").otherwise(F.col("text")).alias("text")
    )
    value_counts = (
        unpivoted.filter(all_not_null("text"))
        .groupBy("column_name", collapsed_text)
        .count()
    )
    row_count = F.col("count")
    count_exprs = {"value_count": row_count} | {
        f"{value_type}_count": F.when(is_parseable(F.col("text")), row_count)
        for value_type, is_parseable in _PARSE_CHECKS.items()
    }
    type_counts = value_counts.groupBy("column_name").agg(
        *(F.sum(n).alias(name) for name, n in count_exprs.items())
    )
    column_names_df = raw.sparkSession.range(1).select(
        F.explode(F.lit(columns)).alias("column_name")
    )

    def meets_threshold(value_type):
        count = F.col(f"{value_type}_count")
        return (count > 0) & (count * 100 >= F.col("value_count") * TYPE_MAJORITY_PCT)

    candidate_types = [
        F.when(meets_threshold(value_type), dtype)
        for value_type, dtype in SUGGESTED_TYPES.items()
    ]
    return (
        column_names_df.join(type_counts, "column_name", "left")
        .fillna(0)
        .withColumn("inferred_type", F.coalesce(*candidate_types, F.lit("string")))
    )


def find_duplicate_orders(raw: DataFrame) -> DataFrame:
    """Find duplicate order IDs, with their row count (`copies`) and number of distinct `versions`.

    Records are compared by a 128-bit hash, so one scan is enough and full rows are not shuffled.
    """
    # Spark's hash skips nulls, so each column's null flag has to be hashed as well.
    hash_inputs = [*schemas.SOURCE_COLUMNS, *map(F.isnull, schemas.SOURCE_COLUMNS)]
    row_hashes = [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"digest_{seed}")
        for seed in range(2)
    ]
    versions = (
        normalize_records(raw)
        .filter(all_not_null("id"))
        .groupBy("id", *row_hashes)
        .agg(
            F.count("*").alias("copies"),
            F.min("src_seq").alias("first_seq"),
            F.max("src_seq").alias("last_seq"),
        )
    )
    orders = versions.groupBy(F.col("id").alias("order_id")).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
    return orders.filter(F.col("copies") > 1)


def late_arrivals(orders: DataFrame, grace_days: int = 1) -> DataFrame:
    """Summarize arrival delay in days per order date, using each parsed order's first record."""
    delay = F.datediff(F.col("received_at").cast("date"), "order_date").alias("delay")
    arrivals = orders.select("order_id", "src_seq", "order_date", delay)
    first_arrivals = first_per_key(
        arrivals.filter(all_not_null("order_id")), ["order_id"]
    )
    delay_counts = (
        first_arrivals.filter(all_not_null("order_date"))
        .groupBy("order_date", "delay")
        .count()
    )
    date_window = Window.partitionBy("order_date")
    covers_99_pct = (
        F.sum("count").over(date_window.orderBy("delay")) * 100
        >= F.sum("count").over(date_window) * 99
    )
    late_count = F.when(F.col("delay") > grace_days, F.col("count")).otherwise(0)
    return (
        delay_counts.withColumn("covers_99_pct", covers_99_pct)
        .groupBy("order_date")
        .agg(
            F.sum("count").alias("order_count"),
            F.sum(late_count).alias("late_arrivals"),
            F.max("delay").alias("max_delay_days"),
            F.min(F.when(F.col("covers_99_pct"), F.col("delay"))).alias(
                "days_to_99_pct"
            ),
        )
    )
