"""Ingest jobs over a dataset folder: decoding, typing, rejects, ids, and the continuous ingest.

The batch jobs (``decode_messages`` ... ``repeated_messages``) apply the ingest operators
to the captured topic records as one DataFrame.  ``ingest_readings``, ``batched_ingest``
and ``resume_ingest`` run the real streaming ingest into a reading table under the
session's shared folder and return the table as stored.  ``merge_latest_state`` and
``merge_minute_rollup`` fold the ingested rows into stored results built from the
reading table, writing only what the new rows change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions import as_timestamp, minute_of, seconds_between
from gridpulse.operators import ingest as ig
from gridpulse.operators import merge as mg
from gridpulse.operators import telemetry as tm
from gridpulse.operators.joins import broadcast_if_small
from gridpulse import schemas
from gridpulse.plans.dashboard import SNAPSHOT_AS_OF
from gridpulse.plans.publish import sample_messages
from gridpulse.schemas import LATEST_COLUMNS, READING_COLUMNS
from gridpulse.session import checkpointed, run_dir
from gridpulse.sources import Dataset, scan_messages, scan_readings, sinks, stream_glob
from gridpulse.sources.commits import CommitLog
from gridpulse.sources.topic import BATCH_BYTES, publish_file_topic, read_file_topic, write_file_topic
from gridpulse.streaming import ingest as si
from gridpulse.streaming import state as st

DEFAULT_HORIZON_MINUTES = tm.DEFAULT_HORIZON_MINUTES
# When the consumer takes the records of published samples.
INGEST_TIME = "2024-06-15T12:00:00Z"

REPEATED_MESSAGES_SQL = """
SELECT value, count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(DISTINCT "partition") AS partitions
FROM sensor_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return scan_messages(spark, Dataset(root).path("sensor_messages"))


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return scan_readings(spark, Dataset(root).path("readings"))


# ---------------------------------------------------------------- batch views of the ingest


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return ig.decode_messages(_messages(spark, root))


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    return ig.coerce_types(_messages(spark, root))


def split_rejects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every refused record to the quarantine table at ``target`` (a new folder under the shared folder when omitted)
    and return that table."""
    target = target or run_dir(spark, "quarantine")
    ig.split_rejects(_messages(spark, root)).write.parquet(target)
    return spark.read.parquet(target)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return ig.reject_summary(_messages(spark, root))


def ingest_latency(spark: SparkSession, root: str) -> DataFrame:
    return ig.ingest_latency(_messages(spark, root))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    return ig.assign_ids(_messages(spark, root))


def repeated_messages(spark: SparkSession, root: str) -> DataFrame:
    return ig.repeated_messages(_messages(spark, root))


# ---------------------------------------------------------------- the continuous ingest


class IngestRun:
    """Folders of one ingest run: reading table, quarantine, checkpoints and the topic."""

    def __init__(self, spark: SparkSession, job: str):
        base = run_dir(spark, job)
        self.topic = f"{base}/topic"
        self.target = f"{base}/readings"
        self.rejects = f"{base}/rejects"
        self.checkpoint = f"{base}/checkpoint"


def stored_readings(spark: SparkSession, target: str) -> DataFrame:
    """The reading table's 15 columns as stored."""
    return sinks.read_reading_table(spark, target).select(*READING_COLUMNS)


def ingest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stream every captured record through the ingest into a new reading table and
    return that table; rejects land in the run's quarantine folder."""
    run = IngestRun(spark, "ingest")
    sinks.ensure_table(spark, run.target)
    stream = read_file_topic(spark, stream_glob(Dataset(root).path("sensor_messages")))
    si.start_ingest(stream, run.target, run.rejects, run.checkpoint, available_now=True).awaitTermination()
    return stored_readings(spark, run.target)


def _replay_as_topic(spark: SparkSession, root: str, run: IngestRun, rows: int, shares: int | None = None) -> None:
    """Lay the captured records out as a file topic of at most ``rows`` records per file."""
    write_file_topic(_messages(spark, root), run.topic, rows, shares)


def batched_ingest(spark: SparkSession, root: str, rows: int = si.DEFAULT_BATCH_ROWS) -> DataFrame:
    """The ingest in bounded batches: one topic file (at most ``rows`` records) per write and checkpoint.

    As many streams as the cluster has cores share the topic, since a small batch keeps one core busy.  A trigger fires as soon as a file is available, so a partial batch never waits; with
    Kafka the same bounds come from ``batched_ingest_options``.
    """
    run = IngestRun(spark, "batched-ingest")
    _replay_as_topic(spark, root, run, rows, spark.sparkContext.defaultParallelism)
    si.ingest_shares(spark, run.topic, run.target, run.rejects, run.checkpoint)
    return stored_readings(spark, run.target)


def resume_ingest(spark: SparkSession, root: str, rows: int = si.DEFAULT_BATCH_ROWS,
                  stop_after: int = 1) -> DataFrame:
    """Stop a bounded-batch ingest after ``stop_after`` completed batches, restart it on the
    same checkpoints and target, and return the table once everything is consumed."""
    run = IngestRun(spark, "resume-ingest")
    _replay_as_topic(spark, root, run, rows)
    sinks.ensure_table(spark, run.target)
    first = si.start_ingest(read_file_topic(spark, run.topic, 1), run.target, run.rejects, run.checkpoint,
                            interval="100 milliseconds")
    si.stop_after_batches(first, stop_after)
    si.ingest_file_topic(spark, run.topic, run.target, run.rejects, run.checkpoint, files_per_batch=None)
    return stored_readings(spark, run.target)


# ---------------------------------------------------------------- merges into stored results


def _new_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows of the captured records, keeping arrival order fields for merges."""
    return ig.accepted_readings(ig.classify(_messages(spark, root)), keep_source=True)


def _merge(spark: SparkSession, path: str, fold: st.Fold, *changes: DataFrame) -> DataFrame:
    """Add changes to a kept table, one after the other, and return the table as they leave it.

    Each step writes only its own changes, so stored rows that it doesn't touch stay as they are.
    """
    log = CommitLog(spark, path)
    for rows in changes:
        change = log.begin()
        st.add_rows(change, "merged", rows, fold)
        change.commit()
    return st.read_kept(spark, path, "merged", changes[0].schema, fold)


def _merge_latest(spark: SparkSession, table: str, readings: DataFrame, new: DataFrame) -> DataFrame:
    return _merge(spark, table, mg.newest_candidates, *[
        mg.newest_candidates(mg.candidates(rows, is_new)) for rows, is_new in ((readings, False), (new, True))])


def _merge_rollup(spark: SparkSession, table: str, readings: DataFrame, new: DataFrame) -> DataFrame:
    return mg.rollup_from_parts(_merge(spark, table, mg.combine_parts, mg.rollup_parts(readings), mg.rollup_parts(new)))


def merge_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Build the latest-state table from the reading table, upsert the ingested messages
    into it, and return the table as stored."""
    table = run_dir(spark, "merge-latest")
    return _merge_latest(spark, table, _readings(spark, root), _new_rows(spark, root)).select(*LATEST_COLUMNS)


def merge_minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Build the stored full-history rollup from the reading table, fold the ingested
    messages into it, and return the rollup as stored."""
    return _merge_rollup(spark, run_dir(spark, "merge-rollup"), _readings(spark, root), _new_rows(spark, root))


def late_arrivals(spark: SparkSession, root: str, minutes: int = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Store every accepted message however late it is, fold it into both stored results, and say what it did there.

    ``inside_horizon`` says whether its event lies within ``minutes`` of its ingest time, so that it still
    revises a dashboard bucket; ``bucket_events`` counts the readings that its minute and building now have;
    ``becomes_latest`` says whether it is now its device's newest row, which a late message never is when a newer
    row exists.
    """
    base, readings = run_dir(spark, "late-arrivals"), _readings(spark, root)
    new = checkpointed(_new_rows(spark, root))
    sinks.ensure_table(spark, f"{base}/readings")
    sinks.append_readings(new.select(*READING_COLUMNS), f"{base}/readings")
    latest = _merge_latest(spark, f"{base}/latest", readings, new)
    winners = checkpointed(latest.filter("is_new").select(
        "device_id", F.col("partition").alias("_wp"), F.col("offset").alias("_wo")))
    buckets = _merge_rollup(spark, f"{base}/rollup", readings, new).select(
        "ts_minute", "building", F.col("events").alias("bucket_events"))
    arrival = new.select("partition", "offset", "device_id", "building", "event_ts", "ingest_ts",
                         minute_of(F.col("event_ts")).alias("ts_minute"),
                         seconds_between(F.col("ingest_ts"), F.col("event_ts")).alias("delay_seconds"))
    is_winner = (F.col("_wp") == F.col("partition")) & (F.col("_wo") == F.col("offset"))
    return (arrival.join(broadcast_if_small(winners), "device_id", "left").join(buckets, ["ts_minute", "building"], "left")
            .select("partition", "offset", "device_id", "event_ts", "ingest_ts", "delay_seconds",
                    (F.col("delay_seconds") < minutes * 60).alias("inside_horizon"), "bucket_events",
                    F.coalesce(is_winner, F.lit(False)).alias("becomes_latest")))


# ---------------------------------------------------------------- streams


def _reading_stream(spark: SparkSession, path: str) -> DataFrame:
    return (spark.readStream.schema(schemas.READINGS).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(stream_glob(path)))


def latest_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the reading table through the keyed latest-state aggregate and return the
    latest-state table it maintains."""
    base = run_dir(spark, "latest-stream")
    query = st.start_latest_state(_reading_stream(spark, Dataset(root).path("readings")), f"{base}/table",
                                  f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return st.read_latest_state(spark, f"{base}/table")


def minute_rollup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the reading table into the stored minute rollup and return the rollup it maintains."""
    base = run_dir(spark, "rollup-stream")
    query = st.start_minute_rollup(_reading_stream(spark, Dataset(root).path("readings")), f"{base}/table",
                                   f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return st.read_minute_rollup(spark, f"{base}/table")


def refresh_stream(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF, period: str = st.DEFAULT_REFRESH) -> DataFrame:
    """Refresh the dashboard every ``period`` while the reading table streams in, then once more at ``as_of``.

    Returns the indicators of that last refresh; all outputs are stored beside them.
    """
    base = run_dir(spark, "refresh-stream")
    query = st.start_refresh(_reading_stream(spark, Dataset(root).path("readings")), f"{base}/tables", f"{base}/checkpoint",
                             period, earliest=as_of)
    st.stop_when_read(query)
    st.refresh_at(spark, f"{base}/tables", as_of)
    return st.read_outputs(spark, f"{base}/tables")[tm.KPIS].select(as_timestamp(as_of).alias("as_of"), "*")


def publish_and_ingest(spark: SparkSession, root: str, taken_at=INGEST_TIME) -> DataFrame:
    """Publish every raw sample to a new topic, ingest the topic, and return the stored readings.

    Samples of devices that the registry lacks have no building and end in the quarantine.
    """
    run = IngestRun(spark, "publish-ingest")
    publish_file_topic(sample_messages(spark, root), run.topic)
    si.ingest_file_topic(spark, run.topic, run.target, run.rejects, run.checkpoint, taken_at=taken_at)
    return stored_readings(spark, run.target)
