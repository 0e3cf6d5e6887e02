"""Tests for CSV schema inference and type parsing. The edge-case values are synthetic."""

from pyspark.sql import functions as F

from mealmile.schemas import BIGINT
from mealmile.sources.csv_types import infer_schema, try_parse_as
from tests.building import create_df, collect_sorted_tuples


def test_schema_inference_avoids_failing_casts(spark, monkeypatch):
    """Use ANSI casts so that the costly exceptions `try_cast` would swallow fail the job."""
    columns = [
        ("boolean", "True", "false"),
        ("int", "-2147483648", "2147483647.0"),
        ("int", "007", None),
        ("bigint", "1", "2147483648"),
        ("bigint", "1", "-2147483649"),
        ("double", "24", "4.5"),
        ("double", "1", "1" * 25),
        ("date", "2025-03-01", "2025-03-02 00:00:00"),
        ("string", "1", "true"),
        ("string", "2025-03-01", "Urban"),
        ("string", None, None),
    ]
    expected_types, *rows = zip(*columns)
    strings_df = create_df(
        spark, ", ".join(f"c{n} string" for n in range(len(columns))), *rows
    )
    column_class = type(F.lit(0))
    monkeypatch.setattr(column_class, "try_cast", column_class.cast)
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert (
        tuple(field.dataType.simpleString() for field in infer_schema(strings_df))
        == expected_types
    )


def test_bigint_parsing_preserves_precision_across_formats(spark):
    expected = dict.fromkeys(
        ["24", "+24", "24.", "24.00", " 24\t", "0" * 30 + "24"], 24
    )
    expected |= {f"{2**63 - 1}.0": 2**63 - 1, str(-(2**63)): -(2**63), "-0.0": 0}
    expected |= dict.fromkeys(
        [str(2**63), "24.01", "2e1", "2 4", "24.0.0", ".0", "-", ""]
    )
    strings_df = create_df(spark, "text string", *zip(expected))
    assert (
        dict(
            collect_sorted_tuples(
                strings_df, "text", try_parse_as(F.col("text"), BIGINT)
            )
        )
        == expected
    )
