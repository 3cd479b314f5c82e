"""Declared schemas and the fixed vocabulary of the metering data.

Tables are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

# Measurement type words, byte-exact UTF-8: production at a plant, feed-in at
# a substation, withdrawal by a customer.
PRODUCTION = "Framleiðsla"
FEED_IN = "Innmötun"
WITHDRAWAL = "Úttekt"
MEASUREMENT_TYPES = (PRODUCTION, FEED_IN, WITHDRAWAL)

# Unit kinds in the legacy register: power plant and substation.
KIND_PLANT = "virkjun"
KIND_SUBSTATION = "stod"

# Column length limits of the normalised store, in characters.
NAME_MAX = 100
KIND_MAX = 100
ID_NUMBER_MAX = 10
TYPE_MAX = 50

# Write modes accepted by the upload endpoints.
WRITE_MODES = ("single", "bulk", "fallback")

# Upload endpoints.
ENDPOINT_MEASUREMENTS = "insert_measurements"
ENDPOINT_TEST = "test-measurement-data"

# Column names of a measurement CSV file; the last one may be absent.
MEASUREMENT_CSV_COLUMNS = (
    "eining_heiti",
    "tegund_maelingar",
    "sendandi_maelingar",
    "timi",
    "gildi_kwh",
    "notandi_heiti",
)

PLANT_UNITS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("heiti", T.StringType()),
        T.StructField("tegund", T.StringType()),
        T.StructField("tegund_stod", T.StringType()),
        T.StructField("eigandi", T.StringType()),
        T.StructField("ar_uppsett", T.IntegerType()),
        T.StructField("manudir_uppsett", T.IntegerType()),
        T.StructField("dagur_uppsett", T.IntegerType()),
        T.StructField("x_hnit", T.DoubleType()),
        T.StructField("y_hnit", T.DoubleType()),
        T.StructField("tengd_stod", T.StringType()),
    ]
)

REGISTERED_USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("heiti", T.StringType()),
        T.StructField("kennitala", T.StringType()),
        T.StructField("eigandi", T.StringType()),
        T.StructField("ar_stofnad", T.IntegerType()),
        T.StructField("x_hnit", T.DoubleType()),
        T.StructField("y_hnit", T.DoubleType()),
    ]
)

METER_READINGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("eining_heiti", T.StringType()),
        T.StructField("tegund_maelingar", T.StringType()),
        T.StructField("sendandi_maelingar", T.StringType()),
        T.StructField("timi", T.TimestampNTZType()),
        T.StructField("gildi_kwh", T.DoubleType()),
        T.StructField("notandi_heiti", T.StringType()),
    ]
)

UPLOAD_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]
)

UPLOAD_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "plant_units": PLANT_UNITS,
    "registered_users": REGISTERED_USERS,
    "meter_readings": METER_READINGS,
    "upload_files": UPLOAD_FILES,
    "upload_lines": UPLOAD_LINES,
}
