"""Column lists of the lake's datasets."""

from pyspark.sql import types as T

# The sixteen fields of a directory listing record, in the order the silver job emits them.
RECORD_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
]
# Fields that the directory added to its records later, with their types. Others are text.
ADDED_FIELDS = {"updated_at": "string", "tags": "array<string>"}
COORDINATES = ["longitude", "latitude"]
RECORD_STRING_FIELDS = [f for f in RECORD_FIELDS if f not in COORDINATES]

# Columns of the silver history as it is read back (partition column last).
SILVER_COLUMNS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "street", "city",
    "state", "state_province", "postal_code", "longitude", "latitude", "phone", "website_url",
    "execution_time", "country",
]
SILVER_STRING_COLUMNS = [c for c in SILVER_COLUMNS if c not in COORDINATES]

SILVER_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in COORDINATES else T.StringType()) for c in SILVER_COLUMNS]
)

# Fields whose change makes a new version of a listing between batches.
TRACKED_FIELDS = [
    "name", "brewery_type", "city", "state_province", "country", "phone", "website_url", "address_1",
]

# The three keys of the published gold aggregate and the name of its count.
GOLD_KEYS = ["brewery_type", "state_province", "city"]
GOLD_MEASURE = "aggregated_breweries"

BATCH_COLUMN = "execution_time"
