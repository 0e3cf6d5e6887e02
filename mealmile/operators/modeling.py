"""Star schema of one fact table and five dimensions, with surrogate keys in first-seen order.

A dimension member's attributes and key order come from its row with the lowest `src_seq`, so ids
do not depend on partitioning and later rows never change them.
"""

from collections.abc import Callable, Collection, Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.functions.geo import round_coordinate
from mealmile.operators.dedupe import first_per_key
from mealmile.operators.features import add_calendar, add_location_key
from mealmile.operators.joins import KEY_SHARE, null_safe_join, lookup_join_all
from mealmile.operators.ordering import number_rows
from mealmile.operators.stages import coalesce_if_small
from mealmile.sources.storage import materialize

COURIER_PROFILE_COLUMNS = ("courier_age", "courier_rating", "vehicle_condition")

# Natural key columns of each dimension that has a surrogate key.
NATURAL_KEYS = {
    "dim_restaurant": ("restaurant_key",),
    "dim_date": ("order_date",),
    "dim_location": ("city_type",),
    "dim_conditions": ("weather", "traffic"),
}

_POSITION_COLUMNS = ("position_lat", "position_lng")


def first_seen_members(cleaned: DataFrame, dimension: str) -> DataFrame:
    """Return the distinct members of a `NATURAL_KEYS` dimension, each with its lowest `src_seq`."""
    if dimension == "dim_restaurant":
        positions = _with_rounded_position(
            cleaned.select("src_seq", "restaurant_lat", "restaurant_lng")
        )
        members = add_location_key(first_per_key(positions, _POSITION_COLUMNS))
        return members.select(
            "src_seq", "restaurant_key", "restaurant_lat", "restaurant_lng"
        )
    keys = NATURAL_KEYS[dimension]
    members = first_per_key(cleaned.select("src_seq", *keys), keys)
    return add_calendar(members) if dimension == "dim_date" else members


def add_surrogate_key(members: DataFrame, key_column: str, after: int = 0) -> DataFrame:
    """Replace `src_seq` with a leading column of consecutive ids starting at `after` + 1."""
    attributes = [column for column in members.columns if column != "src_seq"]
    return number_rows(members, ["src_seq"], key_column, after).select(
        key_column, *attributes
    )


def build_dimension(cleaned: DataFrame, dimension: str) -> DataFrame:
    """Build one dimension from cleaned orders. A null key is treated as a regular member."""
    if dimension == "dim_courier":
        profiles = cleaned.select("src_seq", "courier_id", *COURIER_PROFILE_COLUMNS)
        return first_per_key(profiles, ["courier_id"]).drop("src_seq")
    members = first_seen_members(cleaned, dimension)
    return add_surrogate_key(members, schemas.PRIMARY_KEYS[dimension])


def build_dimensions(
    cleaned: DataFrame, with_shares: bool = False
) -> dict[str, DataFrame]:
    """Build all five dimensions, keyed by name, with one scan and one row-numbering pass.

    `with_shares` adds each member's share of the orders and each restaurant's rounded position,
    so the dimensions can be passed as `key_shares` to lookup joins on these orders.
    """
    keys = {
        "dim_courier": ("courier_id",),
        **NATURAL_KEYS,
        "dim_restaurant": _POSITION_COLUMNS,
    }
    dimension = F.coalesce(
        *(F.when(F.grouping(columns[0]) == 0, name) for name, columns in keys.items())
    )
    attributes = (*COURIER_PROFILE_COLUMNS, "restaurant_lat", "restaurant_lng")
    members = (
        _with_rounded_position(cleaned)
        .groupingSets(list(map(list, keys.values())), *chain(*keys.values()))
        .agg(
            dimension.alias("dimension"),
            F.min("src_seq").alias("first_seq"),
            *(F.min_by(name, "src_seq").alias(name) for name in attributes),
            F.count("*").alias("orders"),
        )
    )
    numbered = number_rows(members, ["dimension", "first_seq"], "number")
    totals = (
        coalesce_if_small(numbered)
        .groupBy("dimension")
        .agg(F.min("number"), F.sum("orders"))
        .collect()
    )
    min_row_numbers = {name: min_row_number for name, min_row_number, _ in totals}
    order_count = max((orders for *_, orders in totals), default=1)
    share_columns = (
        [(F.col("orders") / order_count).alias(KEY_SHARE)] if with_shares else []
    )
    position_columns = _POSITION_COLUMNS if with_shares else ()

    def select_dimension(name: str) -> DataFrame:
        dim_df = numbered.filter(F.col("dimension") == name)
        surrogate_key = (F.col("number") - min_row_numbers.get(name, 1) + 1).alias(
            schemas.PRIMARY_KEYS[name]
        )
        if name == "dim_courier":
            return dim_df.select("courier_id", *COURIER_PROFILE_COLUMNS, *share_columns)
        if name == "dim_restaurant":
            restaurant_columns = schemas.DIM_RESTAURANT.names[1:]
            return add_location_key(dim_df).select(
                surrogate_key, *restaurant_columns, *position_columns, *share_columns
            )
        dim_df = dim_df.select(surrogate_key, *keys[name], *share_columns)
        return add_calendar(dim_df) if name == "dim_date" else dim_df

    return {name: select_dimension(name) for name in schemas.DIMENSIONS}


def extend_dimension(
    cleaned: DataFrame, dimension: str, stored_dim: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the dimension members in cleaned orders into existing and new members.

    Existing members get their lowest stored id; new ids continue from the highest stored id.
    """
    surrogate_key = schemas.PRIMARY_KEYS[dimension]
    natural_key = NATURAL_KEYS[dimension]
    stored_ids = stored_dim.groupBy(*natural_key).agg(
        F.min(surrogate_key).alias(surrogate_key)
    )
    members = first_seen_members(cleaned, dimension)
    joined = materialize(null_safe_join(members, stored_ids, natural_key, "left"))
    max_id = stored_dim.agg(F.max(surrogate_key)).first()[0] or 0
    new_members = add_surrogate_key(
        joined.filter(F.isnull(surrogate_key)).drop(surrogate_key),
        surrogate_key,
        after=max_id,
    )
    return (
        joined.filter(F.isnotnull(surrogate_key)).select(*new_members.columns),
        new_members,
    )


def attach_surrogate_keys(
    cleaned: DataFrame,
    dimensions: Mapping[str, DataFrame],
    key_shares: Collection[DataFrame] = (),
) -> DataFrame:
    """Add the four surrogate keys by null-safe joins to dimensions holding these rows' members.

    Restaurants are joined on rounded coordinates, so the key string is formatted once per
    restaurant rather than once per order. They are joined last so that any shuffle for that join
    moves ids instead of strings.
    """
    restaurants = _with_rounded_position(dimensions["dim_restaurant"]).select(
        "restaurant_id", *_POSITION_COLUMNS
    )
    lookups = [
        (dimensions[name].select(schemas.PRIMARY_KEYS[name], *keys), keys)
        for name, keys in NATURAL_KEYS.items()
        if name != "dim_restaurant"
    ] + [(restaurants, _POSITION_COLUMNS)]
    keyed = lookup_join_all(
        _with_rounded_position(cleaned),
        lookups,
        match_nulls=True,
        key_shares=key_shares,
    )
    return keyed.drop(*_POSITION_COLUMNS)


def build_fact(
    cleaned: DataFrame,
    dimensions: Mapping[str, DataFrame],
    key_shares: Collection[DataFrame] = (),
) -> DataFrame:
    """Build one fact row per cleaned row, including `src_seq`, without deduplicating."""
    keyed = attach_surrogate_keys(cleaned, dimensions, key_shares)
    return keyed.select("src_seq", *schemas.FACT_ORDERS.names)


def build_star(
    cleaned: DataFrame,
    members: Mapping[str, DataFrame] | None = None,
    store: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] = dict,
) -> dict[str, DataFrame]:
    """Build all six tables, keyed by name. `members` are optional prebuilt `with_shares` dimensions.

    `store` may write the tables and return the stored versions. The fact table is then joined to
    the stored dimensions, which avoids recomputing them and bases broadcasts on their actual sizes.
    """
    members = members or build_dimensions(cleaned, with_shares=True)
    dimensions = store(
        {
            name: dim_df.drop(KEY_SHARE, *_POSITION_COLUMNS)
            for name, dim_df in members.items()
        }
    )
    return dimensions | store(
        {"fact_orders": build_fact(cleaned, dimensions, members.values())}
    )


def _with_rounded_position(df: DataFrame) -> DataFrame:
    rounded = map(round_coordinate, (F.col("restaurant_lat"), F.col("restaurant_lng")))
    return df.withColumns(dict(zip(_POSITION_COLUMNS, rounded)))
