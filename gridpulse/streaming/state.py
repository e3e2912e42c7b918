"""Tables kept current by streams and merges, and the dashboard refresh that reads them.

* ``start_latest_state`` adds to a latest-state table, after each micro-batch, the newest reading of every device in it.
* ``start_minute_rollup`` adds each micro-batch's sums and counts per minute and building to a stored rollup.
* ``start_refresh`` takes new readings on a fixed period and stores every dashboard output at the tick's
  instant.  It reads the latest state and the readings of the horizon that it keeps, never all history.

No stream holds state between batches, so a reading of any age still counts.  A kept table consists of parts (see
``gridpulse.sources.commits``): a batch writes only what it changes, readers fold the parts, and every few batches
they are folded into one.  One commit covers all tables of a stream, the outputs of a refresh included.

Each reading counts once, also when a stream starts again on a new checkpoint: the files that were taken are listed beside
the tables, and a run leaves out those that earlier runs took.  Only one stream may feed a folder at a time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridpulse.functions import as_timestamp
from gridpulse.operators import merge as mg
from gridpulse.operators import telemetry as tm
from gridpulse.operators.joins import broadcast_if_small
from gridpulse.schemas import LATEST_COLUMNS, READINGS
from gridpulse.session import checkpointed
from gridpulse.sources.commits import Change, CommitLog, read_parts
from gridpulse.streaming.ingest import kept_with

# The tables of a folder: kept results, and the files whose readings they hold.
LATEST, ROLLUP, RECENT, TAKEN = "latest", "rollup", "recent", "taken"
DEFAULT_REFRESH = "2 seconds"
# A kept table with this many parts is folded into one.
DEFAULT_FOLD_EVERY = 20
# What the rollup of the dashboard's horizon reads.
RECENT_COLUMNS = ["event_ts", "building", "temperature_c", "humidity_pct", "latency_ms"]
FILE = "_source_file"

LATEST_ROWS = T.StructType([READINGS[c] for c in [*LATEST_COLUMNS, "id"]])
RECENT_ROWS = T.StructType([READINGS[c] for c in RECENT_COLUMNS])
TAKEN_ROWS = T.StructType([T.StructField("run", T.StringType()), T.StructField(FILE, T.StringType())])

Fold = Callable[[DataFrame], DataFrame]


def newest_rows(readings: DataFrame) -> DataFrame:
    """Per device the whole row, with its id, that has the greatest (event_ts, id)."""
    row = F.struct(*LATEST_COLUMNS, "id")
    return readings.groupBy("device_id").agg(F.max_by(row, F.struct("event_ts", "id")).alias("r")).select("r.*")


def in_parallel(spark: SparkSession, jobs: list[Callable[[], None]]) -> None:
    """Run small Spark jobs side by side, so that one's planning doesn't wait for another's tasks."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]:
            done.result()


# ---------------------------------------------------------------- kept tables


def add_rows(change: Change, table: str, rows: DataFrame, fold: Fold, fold_every: int | None = DEFAULT_FOLD_EVERY) -> None:
    """Add rows to a kept table; once it has ``fold_every`` parts, they become one together with the new rows."""
    parts = change.parts.get(table, [])
    if fold_every and len(parts) >= fold_every:
        change.write(table, fold(change.read(table, rows.schema).select(*rows.columns).unionByName(rows)), parts)
    else:
        change.write(table, rows)


def read_kept(spark: SparkSession, path: str, table: str, schema: T.StructType, fold: Fold) -> DataFrame:
    """A kept table as its newest commit leaves it."""
    parts = CommitLog(spark, path).newest()[1]["parts"].get(table, [])
    return fold(read_parts(spark, path, [(table, p) for p in parts], schema).select(*schema.names))


class Feed:
    """One run of a stream into a folder of kept tables."""

    def __init__(self, spark: SparkSession, path: str, checkpoint: str, fold_every: int | None):
        self.log, self.fold_every = CommitLog(spark, path), fold_every
        self.run = kept_with(spark, checkpoint, "run", lambda: uuid.uuid4().hex[:12])
        parts = self.log.newest()[1]["parts"].get(TAKEN, [])
        taken = read_parts(spark, path, [(TAKEN, p) for p in parts], TAKEN_ROWS).filter(F.col("run") != self.run)
        self.taken = broadcast_if_small(checkpointed(taken.select(FILE).distinct())) if parts else None

    def new_rows(self, batch: DataFrame) -> DataFrame:
        """The rows of a batch whose files no earlier run took."""
        return batch if self.taken is None else batch.join(self.taken, FILE, "left_anti")

    def begin(self, number: int) -> Change | None:
        return self.log.begin(self.run, number)

    def take(self, change: Change, files: list[str]) -> None:
        """List the files of a batch as taken."""
        if files:
            rows = self.log.spark.createDataFrame([(self.run, f) for f in files], TAKEN_ROWS).coalesce(1)
            add_rows(change, TAKEN, rows, lambda all_rows: all_rows.coalesce(1), self.fold_every)


def with_source_file(readings: DataFrame) -> DataFrame:
    """Adds the file that a row was read from; NULL if the source has no files."""
    try:
        return readings.withColumn(FILE, F.col("_metadata.file_path"))
    except AnalysisException:
        return readings.withColumn(FILE, F.lit(None).cast("string"))


def _start(readings: DataFrame, path: str, table: str, checkpoint: str, part_of: Fold, fold: Fold, available_now: bool,
           fold_every: int | None) -> StreamingQuery:
    feed = Feed(readings.sparkSession, path, checkpoint, fold_every)

    def write(batch: DataFrame, number: int) -> None:
        change = feed.begin(number)
        if change is None:
            return
        add_rows(change, table, part_of(feed.new_rows(batch)), fold, feed.fold_every)
        feed.take(change, batch.agg(F.collect_set(FILE)).first()[0])
        change.commit()

    writer = with_source_file(readings).writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/stream")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_latest_state(readings: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                       fold_every: int | None = DEFAULT_FOLD_EVERY) -> StreamingQuery:
    """Keep the latest state in the folder ``path`` current from a stream of stored readings."""
    return _start(readings, path, LATEST, checkpoint, newest_rows, newest_rows, available_now, fold_every)


def read_latest_state(spark: SparkSession, path: str) -> DataFrame:
    return read_kept(spark, path, LATEST, LATEST_ROWS, newest_rows).select(*LATEST_COLUMNS)


def start_minute_rollup(readings: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                        fold_every: int | None = DEFAULT_FOLD_EVERY) -> StreamingQuery:
    """Keep the stored rollup in the folder ``path`` current; each batch adds the sums of its own readings."""
    return _start(readings, path, ROLLUP, checkpoint, mg.rollup_parts, mg.combine_parts, available_now, fold_every)


def read_minute_rollup(spark: SparkSession, path: str) -> DataFrame:
    return mg.rollup_from_parts(read_kept(spark, path, ROLLUP, mg.PARTS, mg.combine_parts))


# ---------------------------------------------------------------- the periodic refresh


def store_outputs(latest: DataFrame, buckets: DataFrame, store: Callable[[str, DataFrame], None],
                  names: list[str] = tm.OUTPUTS) -> None:
    """Compute the two shared results once, and hand every dashboard output by name to ``store``."""
    latest, buckets = latest.persist(), buckets.persist()
    try:
        in_parallel(latest.sparkSession, [latest.count, buckets.count])
        in_parallel(latest.sparkSession, [lambda name=name: store(name, tm.dashboard_output(name, latest, buckets)) for name in names])
    finally:
        latest.unpersist()
        buckets.unpersist()


def _refresh(change: Change, as_of, limit_rows: int | None, names: list[str] = tm.OUTPUTS) -> None:
    """Replace outputs by those of one instant, from the tables as ``change`` leaves them."""
    recent = tm.recent_readings(change.read(RECENT, RECENT_ROWS), as_of)
    latest = newest_rows(change.read(LATEST, LATEST_ROWS)).select(*LATEST_COLUMNS)
    before = {name: list(change.parts.get(name, [])) for name in names}
    store_outputs(latest, tm.limit_rollup(tm.minute_rollup(recent), limit_rows),
                  lambda name, rows: change.write(name, rows, before[name]), names)


def refresh_at(spark: SparkSession, path: str, as_of, limit_rows: int | None = tm.DEFAULT_LIMIT_ROWS) -> None:
    """Store the outputs of one instant from the tables that ``start_refresh`` keeps in the folder ``path``."""
    change = CommitLog(spark, path).begin()
    _refresh(change, as_of, limit_rows)
    change.commit()


def read_outputs(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Every dashboard output by name, all of the same instant."""
    parts = CommitLog(spark, path).newest()[1]["parts"]
    return {name: spark.read.parquet(*[f"{path}/{name}/part={p}" for p in parts[name]]) for name in tm.OUTPUTS if name in parts}


def start_refresh(readings: DataFrame, path: str, checkpoint: str, period: str = DEFAULT_REFRESH,
                  earliest=None, limit_rows: int | None = tm.DEFAULT_LIMIT_ROWS,
                  fold_every: int | None = DEFAULT_FOLD_EVERY) -> StreamingQuery:
    """Every ``period``, take the readings that arrived and store the outputs at the tick's instant.

    The clock is part of the stream, so ticks go on when no reading arrives, and one micro-batch fixes both the rows
    and the instant.  The folder ``path`` holds the latest state, the readings of the horizon, and the outputs; one commit changes
    them together, and ``read_outputs`` reads them.  Older readings leave the horizon, unless a refresh at the instant
    ``earliest`` is still to come.  Without new readings, only what depends on the instant is stored anew.
    """
    spark, columns = readings.sparkSession, [*LATEST_COLUMNS, "id"]
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    ticks = clock.select(*[F.lit(None).cast(readings.schema[c].dataType).alias(c) for c in columns],
                         F.lit(None).cast("string").alias(FILE), F.col("timestamp").alias("tick"))
    feed = Feed(spark, path, checkpoint, fold_every)

    def on_tick(batch: DataFrame, number: int) -> None:
        change = feed.begin(number)
        if change is None:
            return
        batch = batch.persist()
        try:
            tick, files, arrived = batch.agg(F.max(F.unix_micros("tick")), F.collect_set(FILE), F.count_if(F.col("tick").isNull())).first()
            as_of = F.current_timestamp() if tick is None else F.timestamp_micros(F.lit(tick))
            oldest = as_of if earliest is None else F.least(as_of, as_timestamp(earliest))
            if arrived:
                rows = feed.new_rows(batch.filter(F.col("tick").isNull()))
                recent = lambda rows: tm.recent_readings(rows, oldest)
                in_parallel(spark, [
                    lambda: add_rows(change, LATEST, newest_rows(rows), newest_rows, fold_every),
                    lambda: add_rows(change, RECENT, recent(rows.select(*RECENT_COLUMNS)), recent, fold_every),
                    lambda: feed.take(change, files)])
            stored = all(name in change.parts for name in tm.OUTPUTS)
            _refresh(change, as_of, limit_rows, tm.HORIZON_OUTPUTS if stored and not arrived else tm.OUTPUTS)
            change.commit()
        finally:
            batch.unpersist()

    stream = with_source_file(readings).select(*columns, FILE, F.lit(None).cast("timestamp").alias("tick")).unionByName(ticks)
    return (stream.writeStream.trigger(processingTime=period).foreachBatch(on_tick)
            .option("checkpointLocation", f"{checkpoint}/stream").start())


def stop_when_read(query: StreamingQuery, poll_seconds: float = 0.2, patience: float = 60.0) -> None:
    """Stop ``query`` once a batch has found no new file in its file sources.

    The stop waits up to ``patience`` seconds for a moment between two batches, so that it interrupts none.
    """
    while query.isActive:
        progress = query.lastProgress
        files = [s for s in progress["sources"] if "FileStream" in s["description"]] if progress else []
        if files and all(s["startOffset"] == s["endOffset"] for s in files):
            break
        time.sleep(poll_seconds)
    failure, deadline = query.exception(), time.monotonic() + patience
    while query.isActive and query.status["isTriggerActive"] and time.monotonic() < deadline:
        time.sleep(0.02)
    query.stop()
    if failure:
        raise failure
