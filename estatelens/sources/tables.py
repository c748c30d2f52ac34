"""Reading the raw exports and the saved model tables.

Raw exports arrive as Parquet (or CSV) with text columns. Headers are
normalised (trimmed, lower-cased) and checked against the columns the jobs
need, so a renamed or missing column fails at read time instead of producing
silently wrong results later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLIENT_COLUMNS: tuple[str, ...] = (
    "row_order",
    "client_id",
    "client_type",
    "gender",
    "country",
    "region",
    "date_of_birth",
    "acquisition_purpose",
    "loan_applied",
    "referral_channel",
    "satisfaction_score",
)

LISTING_COLUMNS: tuple[str, ...] = (
    "listing_id",
    "client_ref",
    "sale_price",
    "floor_area_sqft",
    "transaction_date",
    "listing_status",
    "unit_category",
)

REQUEST_COLUMNS: tuple[str, ...] = (
    "request_id",
    "country",
    "region",
    "acquisition_purpose",
    "client_type",
    "segment_name",
    "top_n",
)

# Columns that keep a numeric or time type; every other raw column is text.
TYPED_RAW_COLUMNS = {
    "row_order": "bigint",
    "listing_id": "bigint",
    "received_at": "timestamp_ntz",
}


class MissingColumnsError(ValueError):
    """A raw table lacks columns that the jobs require."""


def normalise_header(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name; two names that collide are an error."""
    names = [c.strip().lower() for c in df.columns]
    seen: set[str] = set()
    dupes = sorted({n for n in names if n in seen or seen.add(n)})
    if dupes:
        raise MissingColumnsError(f"column names collide after normalising: {dupes}")
    return df.toDF(*names)


def require_columns(df: DataFrame, required: tuple[str, ...], table: str) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns {missing}")
    return df


def as_text(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast every column to text except those in ``keep`` and the few that carry a declared type."""
    cols = []
    for name, dtype in df.dtypes:
        want = TYPED_RAW_COLUMNS.get(name, "string")
        cols.append(F.col(name) if dtype == want or name in keep else F.col(name).cast(want).alias(name))
    return df.select(*cols)


def read_raw(
    spark: SparkSession, path: str, required: tuple[str, ...], table: str, fmt: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """Read one raw export as text, normalise its header and check required columns.

    CSV is read with a header, every column as a string and doubled quotes as
    escapes. Fields that hold line breaks need ``multi_line``, which reads each
    file in one task. An export without ``row_order`` gets one from the file
    names and the records' places in the files; it orders rows but is no number.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, inferSchema=False, enforceSchema=False, multiLine=multi_line, escape='"')
    df = reader.load(path)
    if "row_order" in required and "row_order" not in (c.strip().lower() for c in df.columns):
        place = F.struct("_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("record"))
        body = normalise_header(df.select("*", place.alias("row_order")))
        return as_text(require_columns(body, required, table), keep=("row_order",))
    return as_text(require_columns(normalise_header(df), required, table))


def stream_path(spark: SparkSession, path: str) -> str:
    """The address of a table for a streaming reader, be it one file or a folder of parts.

    Streaming readers take a plain path for a folder only; a single file needs a
    pattern, here one that matches nothing else.
    """
    address = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = address.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{path[:-1]}[{path[-1]}]" if files.getFileStatus(address).isFile() else path


class Catalog:
    """Locates the input tables of one data folder: ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def buyer_records(self) -> DataFrame:
        return read_raw(self.spark, self.path("buyer_records"), CLIENT_COLUMNS, "buyer_records")

    def property_listings(self) -> DataFrame:
        return read_raw(
            self.spark, self.path("property_listings"), LISTING_COLUMNS, "property_listings"
        )

    def report_requests(self) -> DataFrame:
        return require_columns(
            normalise_header(self.table("report_requests")), REQUEST_COLUMNS, "report_requests"
        )

    def feature_scalers(self) -> DataFrame:
        return self.table("feature_scalers")

    def feature_vocab(self) -> DataFrame:
        return self.table("feature_vocab")

    def cluster_centroids(self) -> DataFrame:
        return self.table("cluster_centroids")

    def embeddings(self) -> DataFrame:
        return self.table("embeddings")
