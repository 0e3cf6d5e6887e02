"""Reports on the effects of cleaning: dropped rows, imputed values and capped outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile.functions.delivery import meets_sla
from mealmile.functions.numbers import percent
from mealmile.operators.repair import (
    DROP_RULES,
    IMPUTED_COLUMNS,
    NUMERIC_TEXT_COLUMNS,
    CleaningStatistics,
    drop_rule,
)
from mealmile.quality.profiling import aggregate_per_column


def _sum_row_counts_where(condition):
    return F.zeroifnull(F.sum(F.when(condition, F.col("row_count"))))


def rows_by_rule(orders: DataFrame) -> DataFrame:
    """Count parsed orders per `drop_rule`; retained rows have a null rule."""
    return orders.groupBy(drop_rule().alias("drop_rule")).agg(
        F.count("*").alias("row_count")
    )


def drop_funnel(rule_counts: DataFrame) -> DataFrame:
    """Return each drop rule's input, dropped and remaining row counts from `rows_by_rule` output."""
    rule = F.col("drop_rule")

    def build_step(index, rule_name):
        rows_before = _sum_row_counts_where(
            rule.isNull() | rule.isin(*DROP_RULES[index:])
        )
        rows_dropped = _sum_row_counts_where(rule == rule_name)
        return F.struct(
            F.lit(index + 1).alias("step_no"),
            F.lit(rule_name).alias("rule_name"),
            rows_before.alias("rows_before"),
            rows_dropped.alias("rows_dropped"),
            (rows_before - rows_dropped).alias("rows_left"),
        )

    steps = F.array(
        *(build_step(index, rule_name) for index, rule_name in enumerate(DROP_RULES))
    )
    return rule_counts.agg(steps.alias("steps")).select(F.inline("steps"))


def imputation_report(
    value_counts: DataFrame, statistics: CleaningStatistics
) -> DataFrame:
    """Report each column's fill value and imputed row count from retained rows' value counts."""
    is_missing = F.col("number").isNull() & F.col("text").isNull()

    def build_metrics(name):
        fill_value = statistics.fills[name]
        is_numeric = name in NUMERIC_TEXT_COLUMNS
        matches_column = F.col("column_name") == name
        return {
            "fill_number": F.lit(fill_value if is_numeric else None).cast("double"),
            "fill_text": F.lit(None if is_numeric else fill_value).cast("string"),
            "missing_rows": _sum_row_counts_where(matches_column & is_missing),
            "kept_rows": _sum_row_counts_where(matches_column),
        }

    return aggregate_per_column(value_counts, IMPUTED_COLUMNS, build_metrics)


def outlier_report(
    value_counts: DataFrame, statistics: CleaningStatistics
) -> DataFrame:
    """Report the delivery time cap and its effect from retained rows' value counts."""
    minutes = F.col("number")
    cap = F.lit(statistics.minutes_cap).cast("double")
    return value_counts.filter(F.col("column_name") == "delivery_minutes").agg(
        _sum_row_counts_where(minutes.isNotNull()).alias("timed_rows"),
        cap.alias("p99_minutes"),
        _sum_row_counts_where(minutes > cap).alias("rows_above"),
        F.max(minutes).alias("max_before"),
        F.least(F.max(minutes), cap).alias("max_after"),
    )


def cleaning_outcomes(orders: DataFrame) -> DataFrame:
    """Compare dropped, imputed and complete parsed orders to detect bias from cleaning."""
    needs_imputation = F.greatest(*map(F.isnull, IMPUTED_COLUMNS))
    outcome = F.when(drop_rule().isNotNull(), "dropped").when(
        needs_imputation, "imputed"
    )
    minutes = F.col("delivery_minutes")
    row_count = F.count("*")
    outcomes = orders.groupBy(outcome.otherwise("complete").alias("outcome")).agg(
        row_count.alias("row_count"),
        F.avg(minutes).alias("avg_delivery_min"),
        percent(F.count_if(meets_sla(minutes)), row_count).alias("sla_pct"),
    )
    row_pct = percent(F.col("row_count"), orders.agg(row_count).scalar()).alias(
        "row_pct"
    )
    return outcomes.select(
        "outcome", "row_count", row_pct, "avg_delivery_min", "sla_pct"
    )
