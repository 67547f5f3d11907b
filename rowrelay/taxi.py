"""Dataset definitions for the taxi ``users`` and ``trips`` tables used by the built-in plans."""

from rowrelay.datasets import Dataset, Field

# Fields of a published taxi trip record, in table order and named as they appear in change messages.
RIDE_FIELDS = (
    Field("VendorID", "int"),
    Field("tpep_pickup_datetime", "timestamp"),
    Field("tpep_dropoff_datetime", "timestamp"),
    Field("passenger_count", "double"),
    Field("trip_distance", "double"),
    Field("RatecodeID", "double"),
    Field("store_and_fwd_flag", "string", max_length=1),
    Field("PULocationID", "int"),
    Field("DOLocationID", "int"),
    Field("payment_type", "int"),
    Field("fare_amount", "double"),
    Field("extra", "double"),
    Field("mta_tax", "double"),
    Field("tip_amount", "double"),
    Field("tolls_amount", "double"),
    Field("improvement_surcharge", "double"),
    Field("total_amount", "double"),
    Field("congestion_surcharge", "double"),
    Field("Airport_fee", "double"),
)
RIDE_COLUMNS = {field.column: field.type for field in RIDE_FIELDS}
FILE_COLUMNS = {"row_no": "bigint", "file_name": "string", **RIDE_COLUMNS}
PICKUP_COLUMN = "tpep_pickup_datetime"
DROPOFF_COLUMN = "tpep_dropoff_datetime"

USERS = Dataset(
    "users",
    "src.source_db.users",
    (
        Field("id", "bigint"),
        Field("name", "string", max_length=255),
        Field("email", "string", max_length=255),
        Field("created_at", "timestamp"),
    ),
)
TRIPS = Dataset(
    "trips",
    "src.source_db.trips",
    (Field("id", "bigint"), *RIDE_FIELDS, Field("created_at", "timestamp")),
)
DATASETS = (USERS, TRIPS)
