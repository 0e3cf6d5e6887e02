"""Incrementally load a cleaned export into the warehouse without changing existing ids."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.functions.nulls import all_not_null
from mealmile.operators import integrity, modeling
from mealmile.operators.conform import conform_to_schema
from mealmile.operators.dedupe import first_per_key
from mealmile.operators.joins import lookup_join
from mealmile.session import run_concurrently
from mealmile.sources.tables import write_table, write_tables
from mealmile.sources.warehouse import Warehouse


def select_new_orders(
    cleaned: DataFrame, warehouse: Warehouse, output_dir: str
) -> DataFrame:
    """Write the first row of each order not yet in the warehouse to `new_orders` and return them.

    The `skipped_orders` and `unfit_values` reports are also written to `output_dir`.
    """
    deduplicated = first_per_key(cleaned.filter(all_not_null("order_id")), ["order_id"])
    unmatched = deduplicated.join(
        warehouse.table("fact_orders"), "order_id", "left_anti"
    )
    new_orders = write_table(unmatched, output_dir, "new_orders")
    reports = {
        "skipped_orders": _find_skipped_orders(cleaned, new_orders),
        "unfit_values": unfit_values(new_orders),
    }
    write_tables(warehouse.spark, reports, output_dir)
    return new_orders


def add_orders(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add cleaned orders with unique ids to the warehouse and return their fact rows.

    Dimensions are extended first and facts are upserted last, each in a single write. Retries are
    therefore idempotent: members already inserted keep the same ids, and only the rest are added.
    """
    _, *members = run_concurrently(
        warehouse.spark,
        partial(_insert_new_couriers, warehouse, orders),
        *(
            partial(_insert_new_members, warehouse, name, orders)
            for name in modeling.NATURAL_KEYS
        ),
    )
    facts = modeling.build_fact(orders, dict(zip(modeling.NATURAL_KEYS, members)))
    new_facts = conform_to_schema(facts.drop("src_seq"), schemas.FACT_ORDERS)
    warehouse.open_for_upserts("fact_orders").upsert(new_facts, ["order_id"])
    return new_facts


def flag_new_couriers(new_facts: DataFrame, known_couriers: DataFrame) -> DataFrame:
    """Return the keys of `new_facts`, flagging couriers that are absent from `known_couriers`."""
    courier_lookup = known_couriers.select("courier_id", F.lit(True).alias("is_known"))
    fact_keys = new_facts.select("order_id", *schemas.FOREIGN_KEYS)
    is_new = F.col("courier_id").isNotNull() & F.col("is_known").isNull()
    return lookup_join(fact_keys, courier_lookup, ["courier_id"]).select(
        *fact_keys.columns, is_new.alias("new_courier")
    )


def unfit_values(cleaned: DataFrame) -> DataFrame:
    """Return one row per value in cleaned orders that does not fit its warehouse column type."""
    tables = schemas.WAREHOUSE_TABLES
    violations = [
        violation
        for table in tables
        for violation in integrity.type_violations(cleaned, table)
    ]
    checked = cleaned.withColumn("reason", integrity.reason(*violations))
    return integrity.explode_violations(checked, ["src_seq", "order_id"])


def _insert_new_couriers(warehouse: Warehouse, orders: DataFrame) -> None:
    table = warehouse.open_for_upserts("dim_courier")
    couriers = modeling.build_dimension(
        orders.filter(all_not_null("courier_id")), "dim_courier"
    )
    new_couriers = couriers.join(table.read(), "courier_id", "left_anti")
    table.replace(
        table.read().unionByName(conform_to_schema(new_couriers, table.schema))
    )


def _insert_new_members(
    warehouse: Warehouse, name: str, orders: DataFrame
) -> DataFrame:
    """Insert new dimension members from `orders` and return all members they reference, with ids."""
    table = warehouse.open_for_upserts(name)
    existing_members, new_members = modeling.extend_dimension(
        orders, name, table.read()
    )
    if not new_members.isEmpty():
        table.replace(
            table.read().union(
                conform_to_schema(new_members.toDF(*table.schema.names), table.schema)
            )
        )
    return existing_members.union(new_members)


def _find_skipped_orders(cleaned: DataFrame, new_orders: DataFrame) -> DataFrame:
    selected_keys = new_orders.select("order_id", F.col("src_seq").alias("taken_seq"))
    joined = lookup_join(
        cleaned.select("src_seq", "order_id"), selected_keys, ["order_id"]
    )
    reason = (
        F.when(F.col("order_id").isNull(), integrity.NULL_KEY)
        .when(F.col("taken_seq").isNull(), "already_stored")
        .otherwise(integrity.DUPLICATE_KEY)
    )
    skipped = joined.filter(~F.col("src_seq").eqNullSafe(F.col("taken_seq")))
    return skipped.select("src_seq", "order_id", reason.alias("reason"))
