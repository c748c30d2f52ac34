"""Listing lines read as a stream: a maintained buyer rollup and line validation.

The rollup is a streaming aggregation keyed by buyer reference. Spark keeps
the running partial sums per buyer in its state store, with no watermark, so
a line that arrives a year after its transaction still counts. Each
micro-batch emits only the buyers it changed (update mode), which replace their
rows in a versioned rollup table, bucket by bucket; the streaming checkpoint holds the progress,
so a restart neither loses nor double counts a line.

Validation tags each line with the reasons its price, area or date text is
unreadable and appends it to a clean or a quarantine table per micro-batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.parse import area_value, money_value, transaction_time
from estatelens.functions.text import is_missing_token
from estatelens.operators.cleaning import finish_rollup, rollup_partials, sold_lines
from estatelens.sources.state import VersionedState
from estatelens.sources.tables import stream_path

LISTINGS_SCHEMA = (
    "listing_id bigint, client_ref string, sale_price string, floor_area_sqft string, "
    "transaction_date string, listing_status string, unit_category string, tower string, "
    "source_file string, received_at timestamp_ntz"
)
PARTIAL_COLUMNS = ("client_id", "listings", "priced", "price_sum", "price_max", "sized", "area_sum", "categories")


def listing_stream(spark: SparkSession, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Listing lines of ``table`` (a folder where files arrive, or one file) as a stream, oldest files first."""
    reader = spark.readStream.schema(LISTINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, table))


def _merge_rollup(state: VersionedState):
    def merge(updated: DataFrame, batch_id: int) -> None:
        if state.meta().get("batch_id", -1) >= batch_id:
            return
        state.replace_rows("partials", updated.select(*PARTIAL_COLUMNS), "client_id", {"batch_id": batch_id})

    return merge


def start_rollup_stream(lines: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True):
    """Start the streaming rollup; the table lives in ``state_dir``, progress in ``checkpoint``."""
    spark = lines.sparkSession
    state = VersionedState(spark, state_dir)
    partials = rollup_partials(sold_lines(lines))
    writer = (
        partials.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_rollup(state))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rollup(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained rollup in its published columns."""
    partials = VersionedState(spark, state_dir).read("partials")
    if partials is None:
        return finish_rollup(spark.createDataFrame([], _PARTIAL_DDL))
    return finish_rollup(partials)


_PARTIAL_DDL = (
    "client_id string, listings bigint, priced bigint, price_sum double, "
    "price_max double, sized bigint, area_sum double, categories array<string>"
)


def _present(name: str) -> Column:
    return F.col(name).isNotNull() & ~is_missing_token(name)


def line_reasons(lines: DataFrame) -> DataFrame:
    """Each line with ``reasons``: 'price', 'area', 'date' when present but unreadable."""
    checks = [
        ("price", "sale_price", money_value),
        ("area", "floor_area_sqft", area_value),
        ("date", "transaction_date", transaction_time),
    ]
    reasons = F.filter(
        F.array(*[F.when(_present(raw) & reader(raw).isNull(), F.lit(name)) for name, raw, reader in checks]),
        lambda r: r.isNotNull(),
    )
    return lines.withColumn("reasons", reasons)


def _split_lines(clean_dir: str, quarantine_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = line_reasons(batch).persist()
        # One folder per micro-batch, overwritten on a retry, so each line lands once.
        tagged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(
            f"{clean_dir}/batch={batch_id}"
        )
        tagged.where(F.size("reasons") > 0).select(
            "listing_id", "client_ref", "source_file", "received_at", "reasons"
        ).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        tagged.unpersist()

    return write


def start_validation_stream(lines: DataFrame, clean_dir: str, quarantine_dir: str, checkpoint: str, available_now: bool = True):
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _split_lines(clean_dir, quarantine_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


QUARANTINE_DDL = "listing_id bigint, client_ref string, source_file string, received_at timestamp_ntz, reasons array<string>"


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """All quarantined lines; none if no batch has been written yet."""
    try:
        return spark.read.schema(QUARANTINE_DDL).parquet(quarantine_dir).drop("batch")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], QUARANTINE_DDL)
