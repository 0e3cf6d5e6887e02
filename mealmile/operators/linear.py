"""Solver for sparse symmetric positive definite linear systems, such as in ridge regression."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mealmile.operators.joins import lookup_join
from mealmile.operators.kernels import conjugate_gradients
from mealmile.sources.storage import materialize, release

# Maximum number of matrix entries in a block that is solved by a single task.
MAX_ENTRIES_PER_TASK = 2_000_000

MAX_ITERATIONS = 10_000


def solve_symmetric(
    equations: DataFrame,
    tolerance: float = 1e-12,
    max_entries_per_task: int | None = None,
) -> DataFrame:
    """Solve the system and return the `solution` for each unknown, identified by `row`.

    Iteration stops when the largest diagonally scaled residual falls to `tolerance` times its
    initial value. `equations` holds one triangle of the matrix as `row`, `col` and `value`, with
    the right-hand side as `target` on the diagonal. Unknowns in different `block`s are independent.
    Blocks that fit in one task are solved locally, in parallel across the cluster. Larger blocks
    also use conjugate gradients, with each matrix-vector product computed as a join and an
    aggregation. `equations` is read more than once, so it should be materialized.
    """
    max_entries_per_task = max_entries_per_task or MAX_ENTRIES_PER_TASK
    block_sizes = equations.groupBy("block").count()
    entry_count, max_block_size = (
        block_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    parallelism = equations.sparkSession.sparkContext.defaultParallelism
    task_count = max(math.ceil(entry_count / max_entries_per_task), parallelism)
    if max_block_size <= max_entries_per_task:
        return _solve_per_task(equations, task_count, tolerance)
    oversized = materialize(block_sizes.filter(F.col("count") > max_entries_per_task))
    small_blocks = lookup_join(equations, oversized, ["block"], "left_anti")
    large_blocks = lookup_join(equations, oversized, ["block"], "left_semi")
    small_solutions = _solve_per_task(small_blocks, task_count, tolerance)
    return small_solutions.union(
        _solve_distributed(large_blocks, max_entries_per_task, tolerance)
    )


def _solve_per_task(
    equations: DataFrame, task_count: int, tolerance: float
) -> DataFrame:
    buckets = equations.groupBy(F.pmod(F.xxhash64("block"), F.lit(task_count)))
    return buckets.applyInArrow(
        lambda blocks: conjugate_gradients(blocks, tolerance, MAX_ITERATIONS),
        "row string, solution double",
    )


def _solve_distributed(
    equations: DataFrame, max_entries_per_task: int, tolerance: float
) -> DataFrame:
    """Solve across the cluster, caching the matrix partitioned by column with dense columns salted.

    If an executor is lost, its partitions are recomputed from the materialized equations.
    """
    triangle = equations.select("row", "col", "value")
    transposed = triangle.filter(F.col("row") != F.col("col")).select(
        "col", "row", "value"
    )
    entries = materialize(triangle.union(transposed))
    salt_count = F.ceil(F.count("*") / max_entries_per_task).alias("pieces")
    column_salts = materialize(entries.groupBy("col").agg(salt_count))
    salted = lookup_join(entries, column_salts, ["col"]).select(
        *entries.columns, F.pmod(F.xxhash64("row"), "pieces").alias("piece")
    )
    vectors = equations.filter(F.col("row") == F.col("col")).join(column_salts, "col")
    vectors = vectors.select(
        "row",
        "pieces",
        F.col("value").alias("diagonal"),
        F.lit(0.0).alias("solution"),
        F.col("target").alias("residual"),
        (F.col("target") / F.col("value")).alias("direction"),
    )
    partition_count = int(
        equations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_count = min(
        partition_count, math.ceil(entries.count() / max_entries_per_task)
    )
    matrix = salted.repartition(partition_count, "col", "piece").persist()
    try:
        return _run_conjugate_gradients(matrix, vectors, tolerance)
    finally:
        matrix.unpersist()
        release(entries)
        release(column_salts)


def _run_conjugate_gradients(
    matrix: DataFrame, vectors: DataFrame, tolerance: float
) -> DataFrame:
    diagonal = F.col("diagonal")
    residual = F.col("residual")
    direction = F.col("direction")
    state, metrics = _multiply_matrix_vector(matrix, vectors)
    threshold = tolerance * metrics[0]
    for _ in range(MAX_ITERATIONS):
        max_residual, rho, curvature, cross_term, quadratic_term = metrics
        if max_residual <= threshold:
            return state.select("row", "solution")
        # Derive the next rho (squared preconditioned residual norm) from these metrics to avoid a
        # second pass per iteration.
        step_size = rho / curvature
        next_rho = max(
            rho - 2 * step_size * cross_term + step_size * step_size * quadratic_term,
            0.0,
        )
        updated = state.withColumn(
            "solution", F.col("solution") + step_size * direction
        )
        updated = updated.withColumn("residual", residual - step_size * F.col("image"))
        next_direction = residual / diagonal + next_rho / rho * direction
        vectors = updated.withColumn("direction", next_direction).drop("image")
        previous_state, (state, metrics) = state, _multiply_matrix_vector(
            matrix, vectors
        )
        release(previous_state)
    raise ArithmeticError(f"No solution within {MAX_ITERATIONS} steps")


def _multiply_matrix_vector(
    matrix: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, list[float]]:
    """Return the materialized vectors with `image` (matrix times `direction`) and step metrics."""
    salt = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1)).alias(
        "piece"
    )
    directions = vectors.select(F.col("row").alias("col"), salt, "direction")
    entries = matrix.join(directions.hint("shuffle_hash"), ["col", "piece"])
    terms = entries.select("row", (F.col("value") * F.col("direction")).alias("image"))
    rows = vectors.unionByName(terms, allowMissingColumns=True)
    summed = rows.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in rows.columns[1:])
    )
    observation = Observation()
    metric_exprs = (
        "max(abs(residual / diagonal))",
        "sum(residual * residual / diagonal)",
        "sum(direction * image)",
        "sum(residual * image / diagonal)",
        "sum(image * image / diagonal)",
    )
    return materialize(summed.observe(observation, *map(F.expr, metric_exprs))), list(
        observation.get.values()
    )
