"""Declared schemas of the raw inputs and a loader that always uses them.

Reading with a declared schema skips inference (a full extra pass over JSON
or CSV at scale) and makes a drifted file fail loudly instead of silently
changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("rated_at", T.StringType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RECEIPTS = T.StructType([
    T.StructField("orderID", T.StringType()),
    T.StructField("storeID", T.LongType()),
    T.StructField("storeProvince", T.StringType()),
    T.StructField("receivable", T.DoubleType()),
    T.StructField("dateTS", T.LongType()),
    T.StructField("payType", T.StringType()),
    T.StructField("productCount", T.LongType()),
    T.StructField("discountRate", T.DoubleType()),
])

BANK_CONTACTS = T.StructType(
    [T.StructField("age", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (
        "job", "marital", "education", "credit_default", "housing", "loan",
        "contact", "month", "day_of_week")]
    + [T.StructField(c, T.LongType()) for c in ("duration", "campaign", "pdays", "previous")]
    + [T.StructField("poutcome", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in (
        "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed")]
    + [T.StructField("y", T.StringType())]
)

# The eleven audio features, in catalog order.
AUDIO_FEATURES = [
    "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo",
]
_INT_FEATURES = {"key", "mode"}


def _feature_fields() -> list[T.StructField]:
    return [
        T.StructField(c, T.IntegerType() if c in _INT_FEATURES else T.DoubleType())
        for c in AUDIO_FEATURES
    ]


TRACK_CATALOG = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("explicit", T.IntegerType()),
        T.StructField("artists", T.StringType()),
        T.StructField("id_artists", T.StringType()),
        T.StructField("release_date", T.StringType()),
    ]
    + _feature_fields()
    + [T.StructField("time_signature", T.IntegerType())]
)

KAFKA_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SAVED_TRACK_PAGES = T.StructType([
    T.StructField("request_url", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

AUDIO_FEATURE_RESPONSES = T.StructType(
    [T.StructField("id", T.StringType())]
    + _feature_fields()
    + [
        T.StructField("type", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("track_href", T.StringType()),
        T.StructField("analysis_url", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("time_signature", T.IntegerType()),
    ]
)

TEXT_LINES = T.StructType([T.StructField("value", T.StringType())])
LABELLED_POINTS = T.StructType([T.StructField("line", T.StringType())])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "movie_ratings": MOVIE_RATINGS,
    "exported_ratings": MOVIE_RATINGS,
    "movies": MOVIES,
    "receipts": RECEIPTS,
    "bank_contacts": BANK_CONTACTS,
    "track_catalog": TRACK_CATALOG,
    "track_messages": KAFKA_RECORDS,
    "saved_track_pages": SAVED_TRACK_PAGES,
    "audio_features": AUDIO_FEATURE_RESPONSES,
    "text_lines": TEXT_LINES,
    "labelled_points": LABELLED_POINTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
