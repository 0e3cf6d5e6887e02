"""Many-to-one joins that handle data skew by broadcasting small tables or salting hot keys."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile.operators.stages import estimated_bytes, is_small
from mealmile.schemas import BIGINT, INT, schema_of
from mealmile.sources.literal import literal_frame

# Hot keys are split into salt buckets this many times smaller than a shuffle partition, so a few
# buckets hashing to the same partition do not cause skew.
SALT_BUCKETS_PER_PARTITION = 8

SALT = "_salt"

# Column holding the fraction of all rows that have a given key.
KEY_SHARE = "_share"

# Columns hashed to assign a hot key's rows to salt buckets. Falls back to hashing the whole row.
ROW_ID_COLUMNS = ("src_seq", "order_id", "line_no")

# A Bloom filter is sized to the estimated storage size of its keys, clamped to these bounds.
MIN_FILTER_BYTES = 2**10
MAX_FILTER_BYTES = 8 * 2**20

_HOT_KEYS_SCHEMA = schema_of(_key_hash=BIGINT, _pieces=INT)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup table that has few rows per key, usually one.

    The lookup table is broadcast if it `is_small`. Otherwise both sides are shuffled: each hot
    key's rows are salted into buckets, and only that key's lookup rows are replicated to every
    bucket. `how` is `left`, `inner`, `left_semi` or `left_anti`.
    """
    return lookup_join_all(rows, [(lookup_df, on)], how, match_nulls)


def lookup_join_all(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
    match_nulls: bool = False,
    key_shares: Collection[DataFrame] = (),
) -> DataFrame:
    """Apply `lookup_join` for each (table, join keys) pair, detecting all hot keys in one scan.

    Pass `key_shares` to skip that scan: one DataFrame per pair, with its join keys and `KEY_SHARE`.
    """
    broadcast_flags = [is_small(lookup_df) for lookup_df, _ in lookups]
    shuffle_keys = [
        tuple(on)
        for (_, on), can_broadcast in zip(lookups, broadcast_flags)
        if not can_broadcast
    ]
    hot_keys_by_set = _find_hot_keys(rows, shuffle_keys, key_shares)
    join_fn = null_safe_join if match_nulls else _equi_join
    joined = rows
    for (lookup_df, on), can_broadcast in zip(lookups, broadcast_flags):
        if can_broadcast:
            joined = join_fn(joined, F.broadcast(lookup_df), on, how)
        elif hot_keys := hot_keys_by_set[tuple(on)]:
            salted, replicated = _salt(joined, lookup_df, on, hot_keys)
            joined = join_fn(salted, replicated, [*on, SALT], how).drop(SALT)
        else:
            joined = join_fn(joined, lookup_df, on, how)
    return joined


def salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT` to both sides as `lookup_join` does, for operations other than a plain join."""
    return _salt(rows, lookup_df, on, _find_hot_keys(rows, [tuple(on)])[tuple(on)])


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality, keeping the join key columns from `left`."""
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def bloom_might_contain(value: Column, keys: DataFrame) -> Column:
    """Test `value` against a Bloom filter built from `keys`; false positives are possible.

    `keys` must have a single column of the same type as `value`. Use this to prefilter a table
    before a shuffle join. It reuses the Bloom filter behind Spark's runtime filters, which have no
    Python API and which the optimizer injects only below a selective predicate. Beyond tens of
    millions of keys, the filter saturates and most values pass.
    """
    spark = keys.sparkSession
    catalyst = spark._jvm.org.apache.spark.sql.catalyst.expressions
    expression_utils = getattr(
        spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils"
    )

    def to_expressions(*columns: Column) -> list:
        return [spark._jsparkSession.expression(column._jc) for column in columns]

    num_bits = 8 * min(max(estimated_bytes(keys), MIN_FILTER_BYTES), MAX_FILTER_BYTES)
    # Use Spark's default of eight bits per key, which determines the number of hash functions.
    size_args = (F.lit(size).cast("bigint") for size in (num_bits // 8, num_bits))
    bloom_agg = catalyst.aggregate.BloomFilterAggregate(
        *to_expressions(F.xxhash64(keys[0]), *size_args)
    )
    bloom = keys.agg(
        Column(expression_utils.column(bloom_agg.toAggregateExpression())).alias(
            "bloom"
        )
    ).scalar()
    probe = catalyst.BloomFilterMightContain(*to_expressions(bloom, F.xxhash64(value)))
    return Column(expression_utils.column(probe))


def _equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(on), how)


def _find_hot_keys(
    rows: DataFrame,
    key_sets: Sequence[tuple[str, ...]],
    key_shares: Collection[DataFrame] = (),
) -> dict[tuple[str, ...], list[tuple[int, int]]]:
    """Return (key hash, salt bucket count) for each hot key, grouped by set of join keys.

    A key is hot if it needs more than one bucket. There are at most `SALT_BUCKETS_PER_PARTITION`
    such keys per shuffle partition, regardless of table size.
    """
    hot_keys_by_set = {on: [] for on in key_sets}
    if not hot_keys_by_set:
        return hot_keys_by_set
    key_sets = list(hot_keys_by_set)
    total_buckets = SALT_BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shares = (
        _precomputed_key_shares(key_shares, key_sets)
        if key_shares
        else _compute_key_shares(rows, key_sets)
    )
    bucket_counts = shares.select(
        "set", "hash", F.ceil(F.col(KEY_SHARE) * total_buckets).alias("pieces")
    )
    for set_index, key_hash, num_buckets in bucket_counts.filter(
        F.col("pieces") > 1
    ).collect():
        hot_keys_by_set[key_sets[set_index]].append((key_hash, num_buckets))
    return hot_keys_by_set


def _compute_key_shares(
    rows: DataFrame, key_sets: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Return each key's `hash` and `KEY_SHARE`, with `set` as the index into `key_sets`."""
    hashes = F.posexplode(F.array(*(F.xxhash64(*on) for on in key_sets))).alias(
        "set", "hash"
    )
    key_counts = rows.select(hashes).groupBy("set", "hash").count()
    row_count = key_counts.agg(F.sum("count") / len(key_sets)).scalar()
    return key_counts.select(
        "set", "hash", (F.col("count") / row_count).alias(KEY_SHARE)
    )


def _precomputed_key_shares(
    share_dfs: Collection[DataFrame], key_sets: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Build the `_compute_key_shares` output from precomputed DataFrames, matched by key columns."""
    shares = []
    for set_index, on in enumerate(key_sets):
        [share_df] = [df for df in share_dfs if set(on) <= set(df.columns)]
        shares.append(share_df.select(F.lit(set_index), F.xxhash64(*on), KEY_SHARE))
    return reduce(DataFrame.union, shares).toDF("set", "hash", KEY_SHARE)


def _salt(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: Sequence[tuple[int, int]],
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT` to both sides. It depends only on row content, so retries are deterministic."""
    hot_keys_df = F.broadcast(
        literal_frame(rows.sparkSession, hot_keys, _HOT_KEYS_SCHEMA)
    )
    is_hot = F.xxhash64(*on) == F.col("_key_hash")
    num_buckets = F.coalesce("_pieces", F.lit(1))
    row_id_cols = [
        name for name in ROW_ID_COLUMNS if name in rows.columns and name not in on
    ]
    row_salt = F.pmod(F.hash(*(row_id_cols or rows.columns)), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    cast_lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in on}
    )
    return (
        rows.join(hot_keys_df, is_hot, "left").select(
            *rows.columns, row_salt.alias(SALT)
        ),
        cast_lookup_df.join(hot_keys_df, is_hot, "left").select(
            *lookup_df.columns, all_salts.alias(SALT)
        ),
    )
