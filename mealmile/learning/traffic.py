"""Model-based imputation of missing traffic levels, as an alternative to mode imputation."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile.functions.times import parse_hour
from mealmile.learning import models
from mealmile.operators.features import add_distance
from mealmile.operators.repair import parse_orders
from mealmile.sources.storage import materialize, scratch_scope
from mealmile.sources.tables import write_table

TRAFFIC_LEVELS = ["Low", "Medium", "High", "Jam"]
TEST_DAYS = 7


@scratch_scope()
def impute_traffic(raw: DataFrame, output_dir: str) -> DataFrame:
    """Predict traffic for raw records where it is missing, and for the last week as a holdout set.

    Writes the `model`, the `predictions` and a `test_report` comparing accuracy with a
    majority-class baseline. Identical training examples are first collapsed into weighted rows,
    so the cost of each optimiser iteration does not grow with the table.
    """
    is_recent = models.in_last_days(raw, F.col("received_at").cast("date"), TEST_DAYS)
    observed = F.when(F.col("traffic").isin(TRAFFIC_LEVELS), F.col("traffic"))
    features_df = materialize(
        add_distance(parse_orders(raw)).select(
            "src_seq",
            observed.alias("observed_traffic"),
            _build_indicator_features(),
            (observed.isNotNull() & ~is_recent).alias("is_training"),
        )
    )
    levels = F.lit(TRAFFIC_LEVELS)
    label = (
        (F.array_position(levels, F.col("observed_traffic")) - 1)
        .cast("double")
        .alias("label")
    )
    train_df = materialize(
        features_df.filter("is_training").groupBy("indicators", label).count()
    )
    classifier = LogisticRegression(
        family="multinomial", weightCol="count", regParam=0.001, maxIter=30, tol=1e-4
    )
    inference_df = features_df.filter(~F.col("is_training"))
    level_index = F.lit(0)
    if model := models.fit(train_df, classifier):
        inference_df = models.store_and_reload(model, output_dir).transform(
            inference_df
        )
        level_index = F.col("prediction").cast("int")
    predicted = levels[level_index].alias("predicted_traffic")
    scored_df = inference_df.select("src_seq", "observed_traffic", predicted)
    predictions = write_table(scored_df, output_dir, "predictions")

    label_counts = train_df.groupBy("label").agg(F.sum("count").alias("rows"))
    majority_class = label_counts.agg(
        F.get(levels, F.max_by("label", "rows").cast("int"))
    ).scalar()
    correctness_df = predictions.select(
        (F.col("observed_traffic") == F.col("predicted_traffic"))
        .cast("int")
        .alias("model"),
        (F.col("observed_traffic") == majority_class).cast("int").alias("baseline"),
    )
    report = correctness_df.agg(
        F.count("model").alias("judged_rows"),
        F.avg("model").alias("accuracy"),
        F.avg("baseline").alias("baseline_accuracy"),
    )
    write_table(report, output_dir, "test_report")
    return predictions


def _build_indicator_features():
    hour = F.coalesce(
        parse_hour(F.col("time_ordered")), parse_hour(F.col("time_picked"))
    )
    return models.indicators(
        {
            "hour": hour,
            "minutes": models.binned(F.col("delivery_minutes"), width=5, top=60),
            "distance": models.binned(F.col("distance_km"), width=5, top=30),
            "extra_orders": models.binned(F.col("multi_deliveries"), width=1, top=3),
            "weather": F.col("weather"),
            "is_festival": F.col("is_festival"),
        }
    )
