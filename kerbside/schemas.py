"""Column names and types for the raw CSV files and the rides table."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# Join key between trips and fares. Not guaranteed to be unique.
RIDE_KEY = ["medallion", "hack_license", "pickup_datetime"]

PICKUP_COORDS = ("pickup_longitude", "pickup_latitude")
DROPOFF_COORDS = ("dropoff_longitude", "dropoff_latitude")
FARE_ITEM_COLUMNS = [
    "fare_amount",
    "surcharge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
]
AMOUNT_COLUMNS = [*FARE_ITEM_COLUMNS, "total_amount"]

# CSV fields in file order, mapped to their target types.
TRIP_FIELDS: dict[str, DataType] = {
    "medallion": TEXT,
    "hack_license": TEXT,
    "vendor_id": TEXT,
    "rate_code": INT,
    "store_and_fwd_flag": TEXT,
    "pickup_datetime": TIME,
    "dropoff_datetime": TIME,
    "passenger_count": INT,
    "trip_time_in_secs": INT,
    "trip_distance": DOUBLE,
    **dict.fromkeys(PICKUP_COORDS + DROPOFF_COORDS, DOUBLE),
}
FARE_FIELDS: dict[str, DataType] = {
    "medallion": TEXT,
    "hack_license": TEXT,
    "vendor_id": TEXT,
    "pickup_datetime": TIME,
    "payment_type": TEXT,
    **dict.fromkeys(AMOUNT_COLUMNS, DOUBLE),
}

RIDE_FIELDS: dict[str, DataType] = {
    "medallion": TEXT,
    "hack_license": TEXT,
    "pickup_datetime": TIME,
    "rate_code": INT,
    "store_and_fwd_flag": TEXT,
    "dropoff_datetime": TIME,
    "passenger_count": INT,
    "trip_time_in_secs": INT,
    "trip_distance": DOUBLE,
    **dict.fromkeys(PICKUP_COORDS + DROPOFF_COORDS, DOUBLE),
    "trip_distance_km": DOUBLE,
    "average_speed_kmh": DOUBLE,
    "pickup_borough": TEXT,
    "dropoff_borough": TEXT,
    "great_circle_distance_km": DOUBLE,
    "vendor_id": TEXT,
    "payment_type": TEXT,
    **dict.fromkeys(AMOUNT_COLUMNS, DOUBLE),
    "taxi_revenue": DOUBLE,
}
RIDE_COLUMNS = list(RIDE_FIELDS)


def to_struct_type(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RIDE_SCHEMA = to_struct_type(RIDE_FIELDS)
RAW_TRIP_SCHEMA = to_struct_type(dict.fromkeys(TRIP_FIELDS, TEXT))
RAW_FARE_SCHEMA = to_struct_type(dict.fromkeys(FARE_FIELDS, TEXT))
