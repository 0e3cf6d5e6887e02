"""Find raw category values missing from the dimensions and suggest corrections by fuzzy matching."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile.operators.repair import repair_text
from mealmile.sources.storage import materialize

MAX_EDIT_DISTANCE = 2


def spelling_audit(
    raw: DataFrame,
    dim_location: DataFrame,
    dim_conditions: DataFrame,
    max_edits: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Count unknown city, traffic and weather values, with the closest match within `max_edits`."""
    dimension_values = dim_location.select(
        F.col("city_type").alias("city")
    ).unionByName(
        dim_conditions.select(
            F.col("traffic").alias("road_traffic_density"),
            F.col("weather").alias("weatherconditions"),
        ),
        allowMissingColumns=True,
    )
    known = (
        dimension_values.unpivot([], dimension_values.columns, "column_name", "known")
        .dropna()
        .distinct()
    )
    value_counts = (
        repair_text(raw.select(*dimension_values.columns))
        .unpivot([], dimension_values.columns, "column_name", "found_value")
        .dropna()
        .groupBy("column_name", "found_value")
        .agg(F.count("*").alias("row_count"))
    )
    join_keys = ["column_name", "found_value"]
    unknown = materialize(
        value_counts.join(known.toDF(*join_keys), join_keys, "left_anti")
    )
    return unknown.join(
        _find_closest_matches(unknown, known, max_edits), join_keys, "left"
    )


def _find_closest_matches(
    unknown: DataFrame, known: DataFrame, max_edits: int
) -> DataFrame:
    """Find the closest `suggestion` within `max_edits` for each unknown value, without a cross join.

    Each known value is split into `max_edits` + 1 segments. In any match, at least one segment
    is unchanged and shifted by at most `max_edits` positions, so an equi-join on segments finds
    all candidates.
    """
    num_segments = max_edits + 1
    segment_numbers = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    offsets = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))

    def extract_segment(column, shift):
        start = F.floor(F.col("known_length") * F.col("piece_no") / num_segments)
        end = F.floor(F.col("known_length") * (F.col("piece_no") + 1) / num_segments)
        return _fold_case(column).substr(
            (start + shift + 1).cast("int"), (end - start).cast("int")
        )

    segment_index = (
        known.withColumn("known_length", F.length("known"))
        .withColumn("piece_no", segment_numbers)
        .withColumn("piece", extract_segment("known", 0))
    )
    join_keys = ["column_name", "known_length", "piece_no", "piece"]
    probes = (
        unknown.withColumn("growth", offsets)
        .withColumn("known_length", F.length("found_value") + F.col("growth"))
        .withColumn("piece_no", segment_numbers)
        .withColumn("shift", offsets)
        .withColumn("piece", extract_segment("found_value", F.col("shift")))
    )
    edit_distance = F.levenshtein(_fold_case("found_value"), _fold_case("known"))
    matches = (
        probes.join(segment_index, join_keys)
        .withColumn("edits", edit_distance)
        .filter(F.col("edits") <= max_edits)
    )
    best_match = F.min(F.struct("edits", "known"))
    return matches.groupBy("column_name", "found_value").agg(
        best_match["known"].alias("suggestion"), best_match["edits"].alias("edits")
    )


def _fold_case(column: str) -> Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)
