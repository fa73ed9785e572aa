"""Schemas and field definitions for incoming posts and the serving table."""

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Post fields, in message serialization order.
POST_FIELDS = (
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)
INTEGER_FIELDS = ("index", "downloaded")
TEXT_FIELDS = tuple(name for name in POST_FIELDS if name not in INTEGER_FIELDS)

# Serving table columns, in table order. The primary key is the post's index.
SERVING_KEY = "id_index"
SERVING_COLUMNS = (
    "id_index",
    "title",
    "category",
    "unique_id",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)
SERVING_VALUE_COLUMNS = tuple(name for name in SERVING_COLUMNS if name != SERVING_KEY)

# Placeholder strings that senders use for missing values.
PLACEHOLDERS = (
    "No Title Data Available",
    "No description available Story format",
    "User Info Error",
    "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
    "Image src error.",
)

# Fields that have a placeholder. A post is complete when all five are populated.
DESCRIPTIVE_FIELDS = ("title", "description", "follower_count", "tag_list", "image_src")

# Sort columns that order a post's archived records from oldest to newest.
RECORD_ORDER = ("sent_at", "record_id")


def _build_schema(field_names: tuple[str, ...]) -> StructType:
    return StructType(
        [
            StructField(name, StringType() if name in TEXT_FIELDS else IntegerType())
            for name in field_names
        ]
    )


POST_SCHEMA = _build_schema(POST_FIELDS)
SERVING_SCHEMA = _build_schema(SERVING_COLUMNS)
