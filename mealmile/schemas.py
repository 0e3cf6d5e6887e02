"""Schemas and keys for every table, from the raw export to the warehouse."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
RATING = DecimalType(3, 2)
KILOMETRES = DecimalType(6, 2)
DEGREES = DecimalType(10, 6)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def column_types(schema: StructType) -> dict[str, DataType]:
    """Map each column name to its data type."""
    return {field.name: field.dataType for field in schema}


# Export columns in file order: (CSV header, raw column name, cleaned column name, raw type).
EXPORT_COLUMNS = (
    ("ID", "id", "order_id", STRING),
    ("Delivery_person_ID", "delivery_person_id", "courier_id", STRING),
    ("Delivery_person_Age", "delivery_person_age", "courier_age", STRING),
    ("Delivery_person_Ratings", "delivery_person_ratings", "courier_rating", STRING),
    ("Restaurant_latitude", "restaurant_latitude", "restaurant_lat", DOUBLE),
    ("Restaurant_longitude", "restaurant_longitude", "restaurant_lng", DOUBLE),
    (
        "Delivery_location_latitude",
        "delivery_location_latitude",
        "delivery_lat",
        DOUBLE,
    ),
    (
        "Delivery_location_longitude",
        "delivery_location_longitude",
        "delivery_lng",
        DOUBLE,
    ),
    ("Order_Date", "order_date", "order_date", STRING),
    ("Time_Orderd", "time_orderd", "time_ordered", STRING),
    ("Time_Order_picked", "time_order_picked", "time_picked", STRING),
    ("Weatherconditions", "weatherconditions", "weather", STRING),
    ("Road_traffic_density", "road_traffic_density", "traffic", STRING),
    ("Vehicle_condition", "vehicle_condition", "vehicle_condition", INT),
    ("Type_of_order", "type_of_order", "order_type", STRING),
    ("Type_of_vehicle", "type_of_vehicle", "vehicle_type", STRING),
    ("multiple_deliveries", "multiple_deliveries", "multi_deliveries", STRING),
    ("Festival", "festival", "is_festival", STRING),
    ("City", "city", "city_type", STRING),
    ("Time_taken(min)", "time_taken_min", "delivery_minutes", STRING),
)

EXPORT_HEADER = ",".join(header for header, _, _, _ in EXPORT_COLUMNS)
CLEANED_NAMES = {raw: cleaned for _, raw, cleaned, _ in EXPORT_COLUMNS}
SOURCE_TYPES = {raw: dtype for _, raw, _, dtype in EXPORT_COLUMNS}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)
SOURCE_TEXT_COLUMNS = tuple(
    name for name, dtype in SOURCE_TYPES.items() if dtype == STRING
)

DELIVERY_CSV_LINES = schema_of(file_name=STRING, line_no=BIGINT, line_text=STRING)

# `src_seq` is a row's unique source sequence number and the only sort key for "first" and "last".
DELIVERIES_RAW = schema_of(src_seq=BIGINT, received_at=TIMESTAMP_NTZ, **SOURCE_TYPES)

# Cleaned columns read by the modelling jobs, which derive the weekday columns themselves.
ORDERS_CLEANED = schema_of(
    src_seq=BIGINT,
    order_id=STRING,
    courier_id=STRING,
    courier_age=INT,
    courier_rating=DOUBLE,
    restaurant_lat=DOUBLE,
    restaurant_lng=DOUBLE,
    delivery_lat=DOUBLE,
    delivery_lng=DOUBLE,
    order_date=DATE,
    time_ordered=STRING,
    time_picked=STRING,
    weather=STRING,
    traffic=STRING,
    vehicle_condition=INT,
    order_type=STRING,
    vehicle_type=STRING,
    multi_deliveries=INT,
    is_festival=STRING,
    city_type=STRING,
    delivery_minutes=DOUBLE,
    distance_km=DOUBLE,
    order_hour=INT,
    is_peak_hour=BOOLEAN,
    is_on_time=INT,
)

DIM_COURIER = schema_of(
    courier_id=STRING, courier_age=INT, courier_rating=RATING, vehicle_condition=INT
)
DIM_RESTAURANT = schema_of(
    restaurant_id=BIGINT,
    restaurant_key=STRING,
    restaurant_lat=DEGREES,
    restaurant_lng=DEGREES,
)
DIM_DATE = schema_of(
    date_id=BIGINT,
    order_date=DATE,
    day_of_week=STRING,
    is_weekend=BOOLEAN,
    month_name=STRING,
    year_no=INT,
)
DIM_LOCATION = schema_of(location_id=BIGINT, city_type=STRING)
DIM_CONDITIONS = schema_of(condition_id=BIGINT, weather=STRING, traffic=STRING)

FACT_ORDERS = schema_of(
    order_id=STRING,
    courier_id=STRING,
    restaurant_id=BIGINT,
    date_id=BIGINT,
    location_id=BIGINT,
    condition_id=BIGINT,
    order_type=STRING,
    vehicle_type=STRING,
    multi_deliveries=INT,
    is_festival=STRING,
    delivery_minutes=INT,
    distance_km=KILOMETRES,
    is_on_time=INT,
    order_hour=INT,
    is_peak_hour=BOOLEAN,
    time_ordered=STRING,
    time_picked=STRING,
    delivery_lat=DEGREES,
    delivery_lng=DEGREES,
)

# String columns of the fact table that must contain a valid time of day.
TIME_OF_DAY_COLUMNS = ("time_ordered", "time_picked")


def to_staging_schema(warehouse_schema: StructType) -> StructType:
    """Return a warehouse table's staging schema, with decimals and minutes as doubles."""
    return schema_of(
        **{
            name: (
                DOUBLE
                if isinstance(dtype, DecimalType) or name == "delivery_minutes"
                else dtype
            )
            for name, dtype in column_types(warehouse_schema).items()
        }
    )


STAGED_ORDERS = schema_of(
    src_seq=BIGINT, batch_id=BIGINT, **column_types(to_staging_schema(FACT_ORDERS))
)

DIMENSIONS = {
    "dim_courier": DIM_COURIER,
    "dim_restaurant": DIM_RESTAURANT,
    "dim_date": DIM_DATE,
    "dim_location": DIM_LOCATION,
    "dim_conditions": DIM_CONDITIONS,
}
WAREHOUSE_TABLES = {**DIMENSIONS, "fact_orders": FACT_ORDERS}

# Each table's first column is its primary key; the fact table's foreign keys use the same names.
PRIMARY_KEYS = {table: schema.names[0] for table, schema in WAREHOUSE_TABLES.items()}
FOREIGN_KEYS = {PRIMARY_KEYS[table]: table for table in DIMENSIONS}

TABLES = {
    "delivery_csv_lines": DELIVERY_CSV_LINES,
    "deliveries_raw": DELIVERIES_RAW,
    "orders_cleaned": ORDERS_CLEANED,
    "staged_orders": STAGED_ORDERS,
    **WAREHOUSE_TABLES,
}


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatch` listing any expected columns that are missing or of the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))
