"""Record layout of a pin and of the keyed pin table."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a pin record, in their declared order.
PIN_FIELDS = (
    "category", "index", "unique_id", "title", "description", "follower_count",
    "tag_list", "is_image_or_video", "image_src", "downloaded", "save_location",
)
# Fields declared as integers; every other field is text.
INTEGER_FIELDS = ("index", "downloaded")
TEXT_FIELDS = tuple(f for f in PIN_FIELDS if f not in INTEGER_FIELDS)

PIN_TYPES = {f: (T.LongType() if f in INTEGER_FIELDS else T.StringType()) for f in PIN_FIELDS}
PIN_STRUCT = T.StructType([T.StructField(f, PIN_TYPES[f]) for f in PIN_FIELDS])
PIN_TEXT_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in PIN_FIELDS])

# Column order of the append table: the raw payload, then the eleven fields as text.
APPEND_TABLE_COLUMNS = (
    "converted_value", "is_image_or_video", "save_location", "unique_id", "tag_list",
    "description", "index", "title", "category", "downloaded", "image_src", "follower_count",
)

# Keyed pin table: the row key comes from unique_id; these pin fields become cf cells,
# (qualifier, source field). save_location is not stored.
KEYED_FAMILY = "cf"
KEYED_ROW_KEY_FIELD = "unique_id"
KEYED_COLUMN_MAP = (
    ("category", "category"),
    ("title", "title"),
    ("followers_count", "follower_count"),
    ("index", "index"),
    ("tag_list", "tag_list"),
    ("description", "description"),
    ("downloaded", "downloaded"),
    ("is_image_or_video", "is_image_or_video"),
    ("image_src", "image_src"),
)
KEYED_QUALIFIERS = tuple(q for q, _ in KEYED_COLUMN_MAP)
WIDE_COLUMNS = ("row_key",) + KEYED_QUALIFIERS

# Kafka-style envelope of a topic message.
ENVELOPE_STRUCT = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
MESSAGE_ID = ("topic", "partition", "offset")

# One stored cell version of the keyed table.
CELL_STRUCT = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.StringType()),
])
CELL_KEY = ("row_key", "family", "qualifier")

# Landing-zone objects: key, content, byte size and modification time.
OBJECT_STRUCT = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
])

# Staff import: the row-key column and the cf qualifiers, in file order.
STAFF_COLUMNS = ("empno", "ename", "designation", "manager", "hire_date", "sal", "deptno")
