"""Report entry points that take `(spark, data_dir)` and query a warehouse directory.

Queries that also write a table accept an `output_dir`, which defaults to a new shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from mealmile.operators.integrity import IntegrityError
from mealmile.reports import (
    causes,
    couriers,
    dashboard,
    festivals,
    kpis,
    restaurants,
    timelines,
    trends,
)
from mealmile.schemas import FOREIGN_KEYS
from mealmile.session import run_concurrently
from mealmile.sources.storage import resolve_output_folder
from mealmile.sources.tables import read_star_schema, read_tables, write_table
from mealmile.sources.warehouse import Warehouse

# Default ad hoc query: each table's row count and how many of its rows have orders.
TABLE_USAGE_SQL = (
    " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(orders) AS rows_with_orders,
           max(orders) AS most_orders
    FROM {table}
    LEFT JOIN (SELECT {key}, count(*) AS orders FROM fact_orders GROUP BY {key}) USING ({key})
    """ for key, table in FOREIGN_KEYS.items())
    + "UNION ALL SELECT 'fact_orders', count(*), count(*), max(1) FROM fact_orders"
)


def _read_facts_and_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "fact_orders", *dimensions)


def weekly_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery time and the 30-minute SLA rate per week."""
    return kpis.weekly_sla(*_read_facts_and_dimensions(spark, data_dir, "dim_date"))


def bottleneck_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delivery time by traffic, weather, peak hour and vehicle type, slowest first."""
    return kpis.bottleneck_factors(
        *_read_facts_and_dimensions(spark, data_dir, "dim_conditions")
    )


def courier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten and bottom ten couriers by SLA rate, including ties."""
    return kpis.courier_ranking(
        *_read_facts_and_dimensions(spark, data_dir, "dim_courier")
    )


def geo_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delivery time and SLA rate by city type and distance bucket."""
    return kpis.geo_hotspots(
        *_read_facts_and_dimensions(spark, data_dir, "dim_location")
    )


def restaurant_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 slowest restaurants by prep time, without adjusting for midnight rollover."""
    return kpis.restaurant_prep(
        *_read_facts_and_dimensions(spark, data_dir, "dim_restaurant")
    )


def restaurant_prep_overnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 slowest restaurants by prep time, adjusted for midnight rollover."""
    return kpis.restaurant_prep_overnight(
        *_read_facts_and_dimensions(spark, data_dir, "dim_restaurant")
    )


def festival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare festival and non-festival orders by delivery time, distance and SLA rate."""
    return kpis.festival_impact(*_read_facts_and_dimensions(spark, data_dir))


def slowest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten weather and traffic combinations with the longest mean delivery time."""
    return kpis.slowest_conditions(
        *_read_facts_and_dimensions(spark, data_dir, "dim_conditions")
    )


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored warehouse tables with their row counts."""
    return Warehouse(spark, data_dir).row_counts()


def adhoc_warehouse_sql(
    spark: SparkSession, data_dir: str, statement: str = TABLE_USAGE_SQL
) -> DataFrame:
    """Run ad hoc SQL against the warehouse tables by name; by default, report table usage."""
    return Warehouse(spark, data_dir).sql(statement)


def dashboard_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized orders table for dashboards, partitioned by order date."""
    star = read_star_schema(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "dashboard")
    extract = write_table(
        dashboard.flatten_orders(star),
        output_path,
        "dashboard_extract",
        partition_by="order_date",
    )
    written_count, expected_count = run_concurrently(
        spark, extract.count, star["fact_orders"].count
    )
    if written_count != expected_count:
        raise IntegrityError(
            f"The extract has {written_count} rows for {expected_count} orders"
        )
    return extract


def sla_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write SLA metrics for every combination of dashboard dimensions, including subtotals."""
    cube = dashboard.sla_cube(
        *_read_facts_and_dimensions(spark, data_dir, "dim_location", "dim_conditions")
    )
    return write_table(
        cube, resolve_output_folder(spark, output_dir, "dashboard"), "sla_cube"
    )


def weekly_sla_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the week-over-week and cumulative SLA rate per city type."""
    return trends.weekly_sla_change(
        *_read_facts_and_dimensions(spark, data_dir, "dim_date", "dim_location")
    )


def sla_mix_and_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose weekly SLA rate changes into order mix and performance effects."""
    tables = read_tables(spark, data_dir, "fact_orders", "dim_date", "dim_conditions")
    return trends.sla_mix_and_performance(*tables)


def observed_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predefined peak hours with the busiest hours observed in the data."""
    return trends.observed_peak_hours(
        *_read_facts_and_dimensions(spark, data_dir, "dim_date", "dim_location")
    )


def approx_active_couriers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate active couriers and restaurants per period from stored daily sketches."""
    daily_sketches = trends.daily_activity_sketches(
        *_read_facts_and_dimensions(spark, data_dir, "dim_date")
    )
    output_path = resolve_output_folder(spark, output_dir, "activity")
    return trends.activity_by_period(
        write_table(daily_sketches, output_path, "daily_activity")
    )


def festival_sla_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the festival time limit that reaches the 30-minute SLA rate of non-festival orders."""
    return festivals.festival_sla_target(
        *_read_facts_and_dimensions(spark, data_dir, "dim_location")
    )


def festival_adjusted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay due to festivals using a stratified comparison."""
    return festivals.festival_adjusted_effect(
        *_read_facts_and_dimensions(spark, data_dir)
    )


def factor_variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of delivery time variance explained by each factor individually."""
    tables = _read_facts_and_dimensions(
        spark, data_dir, "dim_location", "dim_conditions"
    )
    return causes.factor_variance_explained(*tables)


def late_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of up to three factors with an unusually high late rate."""
    return causes.late_segments(
        *_read_facts_and_dimensions(spark, data_dir, "dim_location", "dim_conditions")
    )


def late_order_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each late order to prep or ride time, whichever exceeds its median by more."""
    return causes.attribute_late_orders(*_read_facts_and_dimensions(spark, data_dir))


def courier_weekly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten couriers per week and location."""
    return couriers.weekly_leaderboard(
        *_read_facts_and_dimensions(spark, data_dir, "dim_date")
    )


def courier_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score couriers against their peers on orders of the same difficulty."""
    return couriers.adjusted_scores(*_read_facts_and_dimensions(spark, data_dir))


def courier_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute courier retention by weekly cohort."""
    return couriers.cohort_retention(
        *_read_facts_and_dimensions(spark, data_dir, "dim_date")
    )


def courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct couriers' working shifts and busy time from their orders."""
    return timelines.courier_shifts(
        *_read_facts_and_dimensions(spark, data_dir, "dim_date")
    )


def courier_concurrent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared extra deliveries with the courier's actual overlapping orders."""
    return timelines.concurrent_orders(
        *_read_facts_and_dimensions(spark, data_dir, "dim_date")
    )


def courier_late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive late orders per courier."""
    return timelines.late_streaks(
        *_read_facts_and_dimensions(spark, data_dir, "dim_date")
    )


def restaurant_rolling_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 7-day SLA rate and delivery time per restaurant."""
    return restaurants.rolling_sla(
        *_read_facts_and_dimensions(spark, data_dir, "dim_date")
    )


def restaurant_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 delivery times per restaurant."""
    return restaurants.time_percentiles(*_read_facts_and_dimensions(spark, data_dir))


def restaurant_peak_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each restaurant's peak number of orders awaiting pickup and when it occurred."""
    return restaurants.peak_backlog(
        *_read_facts_and_dimensions(spark, data_dir, "dim_date")
    )


def restaurant_late_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants by late orders and flag those that account for the first 80%."""
    return restaurants.late_pareto(*_read_facts_and_dimensions(spark, data_dir))
