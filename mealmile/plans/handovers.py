"""Import CSV files produced by an upstream job or an external tool."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession

from mealmile import schemas
from mealmile.operators.joins import lookup_join_all
from mealmile.operators.modeling import build_dimensions
from mealmile.plans import prepare
from mealmile.schemas import BIGINT, STRING, column_types, schema_of
from mealmile.sources.csv_files import read_csv_fields
from mealmile.sources.csv_types import infer_schema, cast_to_schema
from mealmile.sources.literal import literal_frame
from mealmile.sources.storage import scratch_scope
from mealmile.sources.tables import read_star_schema, write_table
from mealmile.sources.warehouse import Warehouse

_INPUT_REPORT_SCHEMA = schema_of(
    column_name=STRING, inferred_type=STRING, rows_read=BIGINT
)


@scratch_scope()
def model_cleaned_csv(spark: SparkSession, path: str, staging_dir: str) -> DataFrame:
    """Build the star schema from a schemaless cleaned CSV file or folder and stage it as CSV.

    Records are numbered by file name, then by position in the file. Ids, categories and times of
    day are always kept as strings. `input_columns` reports the row count and the inferred types.
    Returns the fact rows with their `row_no` and main dimension attributes.
    """
    required_types = column_types(schemas.ORDERS_CLEANED[1:])
    parse_observation = Observation()
    raw = read_csv_fields(spark, path, row_number="src_seq", parsed=parse_observation)
    if missing := required_types.keys() - raw.columns:
        raise schemas.SchemaMismatch(f"{path} lacks the columns {sorted(missing)}")
    string_columns = [
        name for name, data_type in required_types.items() if data_type == STRING
    ]
    inferred_schema = infer_schema(raw.drop("src_seq"), string_columns)
    row_count = parse_observation.get["rows"]
    report = [
        (field.name, field.dataType.simpleString(), row_count)
        for field in inferred_schema
    ]
    write_table(
        literal_frame(spark, report, _INPUT_REPORT_SCHEMA), staging_dir, "input_columns"
    )

    # The model's types are at least as wide as the inferred ones: ratings stay doubles even if all
    # are whole numbers. A value that cannot be cast fails the job with an error naming its column.
    cleaned = cast_to_schema(
        raw.select("src_seq", *required_types), schema_of(**required_types), path
    )
    dimensions = build_dimensions(cleaned, with_shares=True)
    star = prepare.model_orders(cleaned, staging_dir, dimensions)
    attribute_columns = [
        "courier_age",
        "courier_rating",
        "restaurant_key",
        "order_date",
    ]
    facts = _with_dimension_attributes(
        star, attribute_columns, match_nulls=True, key_shares=dimensions.values()
    )
    return write_table(
        facts.withColumnRenamed("src_seq", "row_no"), staging_dir, "modelled_rows"
    )


def load_staging_folder(
    spark: SparkSession, staging_dir: str, warehouse_dir: str
) -> DataFrame:
    """Overwrite the warehouse with six staged CSV tables, leaving the staged data unchanged.

    The files have headers, but columns are read by position. Empty fields are read as null. A
    missing table, malformed record, invalid value or key violation raises an error identifying it,
    and nothing is written. Returns the loaded orders with their main dimension attributes.
    """
    with scratch_scope():
        staged = prepare.read_staged_star(spark, staging_dir)
        Warehouse(spark, warehouse_dir).load_or_raise(staged)
    attribute_columns = [
        "courier_rating",
        "restaurant_key",
        "order_date",
        "city_type",
        "weather",
        "traffic",
    ]
    return _with_dimension_attributes(
        read_star_schema(spark, warehouse_dir), attribute_columns, match_nulls=False
    )


def _with_dimension_attributes(
    star: dict[str, DataFrame],
    attribute_columns: list[str],
    match_nulls: bool,
    key_shares: Collection[DataFrame] = (),
) -> DataFrame:
    lookups = [
        (star[dimension].select(key, *dimension_columns), [key])
        for key, dimension in schemas.FOREIGN_KEYS.items()
        if (
            dimension_columns := [
                name for name in attribute_columns if name in star[dimension].columns
            ]
        )
    ]
    facts = star["fact_orders"]
    enriched = lookup_join_all(
        facts, lookups, match_nulls=match_nulls, key_shares=key_shares
    )
    return enriched.select(*facts.columns, *attribute_columns)
