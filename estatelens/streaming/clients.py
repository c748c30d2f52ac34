"""Score client records as they arrive, with the saved model.

The first record per client (lowest ``row_order``) is kept by a streaming
``min_by`` aggregation, so a lower row that arrives after a higher one still
wins. Every micro-batch emits the clients whose kept record changed; those
are cleaned, joined with their purchase rollup (read as a table), imputed with
the saved fill values and scored against the saved centroids, then merged by
client into a versioned scores table. The streaming checkpoint keeps the
progress and the merge skips a micro-batch it has already applied, so a
restart neither loses nor repeats a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.text import null_tokens
from estatelens.operators.cleaning import UNKNOWN, UNKNOWN_FILLED, join_master, normalise_clients
from estatelens.operators.features import FeatureState
from estatelens.operators.scoring import Centroids, assign_from_columns
from estatelens.operators.segmentation import SCORE_COLUMNS
from estatelens.sources.state import VersionedState
from estatelens.sources.tables import stream_path

CLIENTS_SCHEMA = (
    "row_order bigint, client_id string, client_type string, gender string, country string, "
    "region string, date_of_birth string, acquisition_purpose string, loan_applied string, "
    "referral_channel string, satisfaction_score string, agent_notes string"
)
SCORES_DDL = "row_order bigint, client_id string, cluster int, segment_id int, segment_name string, distance double"


def client_stream(spark: SparkSession, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Client records of ``table`` (a folder where files arrive, or one file) as a stream."""
    reader = spark.readStream.schema(CLIENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, table))


def first_records(records: DataFrame) -> DataFrame:
    """Streaming: the lowest-``row_order`` record per client id (null ids form one group)."""
    keyed = records.withColumn("client_id", null_tokens("client_id"))
    others = [c for c in keyed.columns if c != "client_id"]
    return keyed.groupBy("client_id").agg(F.min_by(F.struct(*others), F.col("row_order")).alias("_r")).select(
        "client_id", "_r.*"
    )


def score_records(
    kept: DataFrame, rollup: DataFrame, scalers: DataFrame, vocab: DataFrame, centroids: DataFrame, medians: dict[str, float]
) -> DataFrame:
    """Score kept raw client records with the saved feature state and centroids.

    ``medians`` fills ages and scores for which the state saves no fill value.
    """
    state = FeatureState.from_tables(scalers, vocab)
    fills = medians | {k: v for k, v in dict(state.fills).items() if v is not None}
    clients = normalise_clients(kept.select(*[c.split()[0] for c in CLIENTS_SCHEMA.split(", ")])).fillna(
        {c: UNKNOWN for c in UNKNOWN_FILLED}
    )
    master = join_master(clients, rollup).withColumns(
        {
            "satisfaction_score": F.coalesce(F.col("satisfaction_score"), F.lit(fills.get("satisfaction_score")).cast("double")),
            "age": F.coalesce(F.col("age"), F.lit(fills.get("age")).cast("double")),
        }
    )
    model = Centroids.from_table(centroids)
    model.check_width(state.width)
    return assign_from_columns(master, state, model).select(*SCORE_COLUMNS)


def _merge_scores(state: VersionedState, rollup, scalers, vocab, centroids, medians):
    def merge(updated: DataFrame, batch_id: int) -> None:
        if state.meta().get("batch_id", -1) >= batch_id:
            return
        scored = score_records(updated, rollup, scalers, vocab, centroids, medians)
        state.replace_rows("scores", scored, "client_id", {"batch_id": batch_id})

    return merge


def start_scoring_stream(
    records: DataFrame,
    rollup: DataFrame,
    scalers: DataFrame,
    vocab: DataFrame,
    centroids: DataFrame,
    state_dir: str,
    checkpoint: str,
    available_now: bool = True,
    medians: dict[str, float] | None = None,
):
    """Start scoring; ``medians`` (``age``, ``satisfaction_score``) stands in for fill values that are not saved."""
    spark = records.sparkSession
    state = VersionedState(spark, state_dir)
    writer = (
        first_records(records)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_scores(state, rollup, scalers, vocab, centroids, medians or {}))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    scores = VersionedState(spark, state_dir).read("scores")
    return scores if scores is not None else spark.createDataFrame([], SCORES_DDL)
