"""Structured Streaming over the change feed.

The feed folder is read with ``readStream``; each micro-batch is merged into a
warehouse table inside ``foreachBatch`` by key, so a replayed micro-batch (after
a restart from the checkpoint) changes nothing and the result does not depend
on how the stream is cut into batches.  Where a result needs a whole group
(distinct counts, exact quantiles, sessions), the stream maintains the
de-duplicated rows and the report is a batch aggregate over that table.

Feed times are naive; no event-time watermark is used, because a watermark
would drop the late corrections and replays these jobs must still see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.expressions import as_instant, render_payload, surrogate_key
from ..operators.feed import payload_has_value
from ..operators.incremental import latest_per_key
from ..operators.timeline import exact_quantile_by_group, sessionize
from ..session import prepare_session, warehouse_root
from ..sources.warehouse import Warehouse, days_of, with_partition_column

FEED_FILE = "result_changes.parquet"


def feed_stream(spark: SparkSession, feed_dir: str, file_pattern: str = FEED_FILE,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream: the files in ``feed_dir`` that match ``file_pattern``, and the
    part files in folders that do."""
    reader = spark.readStream.schema(schemas.RESULT_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{feed_dir.rstrip('/')}/{{{file_pattern}}}")  # braces: a pattern matches files, too


def drain(stream: DataFrame, process, checkpoint: str) -> None:
    """Run ``process(batch_df, batch_id)`` over everything available, then stop."""
    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def upsert_latest(wh: Warehouse, name: str, batch: DataFrame, keys: list[str], order: list[str],
                  schema: T.StructType) -> None:
    """Merge a batch so that each key keeps its greatest version by ``order``.

    Stored rows of the batch's days compete with the batch rows; an older or
    replayed change never replaces a newer stored one.  Other days are not read.
    """
    days = days_of(batch)
    if days or not wh.exists(name):
        rivals = wh.read_days(name, schema, days).unionByName(with_partition_column(batch))
        wh.rewrite_days(name, days, latest_per_key(rivals, keys, order))


class _Job:
    """One streaming job: its warehouse folder, checkpoint and stream source."""

    def __init__(self, spark: SparkSession, feed_dir: str, job: str, root: str | None = None,
                 file_pattern: str = FEED_FILE, max_files_per_trigger: int | None = None):
        prepare_session(spark)
        self.spark = spark
        self.root = root or warehouse_root(spark, job)
        self.wh = Warehouse(spark, self.root)
        self.stream = feed_stream(spark, feed_dir, file_pattern, max_files_per_trigger)
        self.checkpoint = f"{self.root}/_checkpoints/{job}"

    def run(self, process) -> None:
        def guarded(df, batch_id):
            # A fresh Warehouse per batch picks up the journal (and replays an
            # unfinished publish) if the previous batch died mid-write.
            self.wh = Warehouse(self.spark, self.root)
            self.wh.recover()
            df = df.persist()
            try:
                process(df, batch_id)
                self.wh.flush()
            finally:
                df.unpersist()
        drain(self.stream, guarded, self.checkpoint)


# ---------------------------------------------------------------- dedupe
DEDUPED = "changes_deduped"


def _dedupe_into(job: _Job, name: str = DEDUPED, where=None):
    def process(df, batch_id):
        src = df if where is None else df.where(where)
        job.wh.delete_insert(name, src.dropDuplicates(["change_id"]), ["change_id"], schemas.RESULT_CHANGES)
    return process


def stream_dedupe_changes(spark: SparkSession, feed_dir: str, root: str | None = None, **kw) -> DataFrame:
    """Each captured change exactly once, however often and late it is replayed."""
    job = _Job(spark, feed_dir, "stream_dedupe", root, **kw)
    job.run(_dedupe_into(job))
    out = job.wh.read(DEDUPED, schemas.RESULT_CHANGES)
    return out.select(*schemas.RESULT_CHANGES.fieldNames())


# ---------------------------------------------------------------- activity fact
STREAM_FACT = T.StructType(list(schemas.FACT.fields) + [T.StructField("_change_id", T.LongType())])


def activity_changes(df: DataFrame) -> DataFrame:
    """Feed changes that carry a loadable value, as fact rows with their version."""
    counted = df.where((F.col("op") != "delete") & payload_has_value("polymorphic_type", "payload"))
    return counted.select(
        surrogate_key("app_result_id", "content_slug").alias("user_activity_key"),
        "app_result_id", "content_slug",
        as_instant("created_time").alias("created_time"), as_instant("modified_time").alias("modified_time"),
        render_payload("polymorphic_type", "payload").alias("value"),
        F.col("change_id").alias("_change_id"))


def stream_activity_upsert(spark: SparkSession, feed_dir: str, root: str | None = None, **kw) -> DataFrame:
    """The activity fact kept current from the feed; the newest version wins per key."""
    job = _Job(spark, feed_dir, "stream_fact", root, **kw)

    def process(df, batch_id):
        upsert_latest(job.wh, schemas.FACT_TABLE, activity_changes(df), ["user_activity_key"],
                      ["modified_time", "_change_id"], STREAM_FACT)

    job.run(process)
    return job.wh.read(schemas.FACT_TABLE, STREAM_FACT).drop("_change_id")


LATEST_DELETES = "latest_deletes"
DELETE_MARKS = T.StructType([schemas.RESULT_CHANGES[c]
                             for c in ("app_result_id", "created_time", "modified_time", "change_id")])


def upsert_live(wh: Warehouse, changes: DataFrame) -> None:
    """Merge feed changes into the fact; a delete voids every older change of its reading.

    The latest delete of each reading is kept in a table of its own.  An older change that
    comes after its delete is compared with it and stays out; a newer one counts.
    """
    upsert_latest(wh, LATEST_DELETES, changes.where(F.col("op") == "delete").select(*DELETE_MARKS.fieldNames()),
                  ["app_result_id"], ["modified_time", "change_id"], DELETE_MARKS)
    days = days_of(changes)
    gone = wh.read_days(LATEST_DELETES, DELETE_MARKS, days).select(
        "app_result_id", F.struct(as_instant("modified_time"), "change_id").alias("_gone"))
    rivals = wh.read_days(schemas.FACT_TABLE, STREAM_FACT, days).unionByName(
        with_partition_column(activity_changes(changes)))
    newest = latest_per_key(rivals, ["user_activity_key"], ["modified_time", "_change_id"])
    live = newest.join(gone, "app_result_id", "left").where(
        F.col("_gone").isNull() | (F.struct("modified_time", "_change_id") > F.col("_gone")))
    wh.rewrite_days(schemas.FACT_TABLE, days, live.drop("_gone"))


def stream_activity_upsert_with_deletes(spark: SparkSession, feed_dir: str, root: str | None = None, **kw
                                        ) -> DataFrame:
    """The activity fact kept current from the feed, without readings that the source has deleted."""
    job = _Job(spark, feed_dir, "stream_live_fact", root, **kw)
    job.run(lambda df, batch_id: upsert_live(job.wh, df))
    return job.wh.read(schemas.FACT_TABLE, STREAM_FACT).select(*schemas.FACT.fieldNames())


# ---------------------------------------------------------------- lateness
def lateness_report(changes: DataFrame) -> DataFrame:
    """Per (modified day, op): changes, late ones (> 1 hour), max and exact p99 lateness."""
    lat = changes.withColumns({
        "day": F.to_date("modified_time"),
        "lateness_us": F.unix_micros(F.col("arrived_time").cast("timestamp"))
        - F.unix_micros(F.col("modified_time").cast("timestamp"))})
    agg = lat.groupBy("day", "op").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("lateness_us") > F.lit(3_600_000_000)).alias("late_changes"),
        F.max("lateness_us").alias("max_lateness_us"))
    p99 = exact_quantile_by_group(lat, ["day", "op"], "lateness_us", 0.99).withColumnRenamed(
        "quantile", "p99_lateness_us")
    return agg.join(p99, ["day", "op"], "left")


def stream_change_lateness(spark: SparkSession, feed_dir: str, root: str | None = None, **kw) -> DataFrame:
    """How late changes reach the feed, per day and operation."""
    job = _Job(spark, feed_dir, "stream_lateness", root, **kw)
    job.run(_dedupe_into(job))
    return lateness_report(job.wh.read(DEDUPED, schemas.RESULT_CHANGES))


# ---------------------------------------------------------------- hourly counts
def hourly_counts(inserts: DataFrame) -> DataFrame:
    return (inserts.groupBy(F.date_trunc("hour", "created_time").cast("timestamp_ntz").alias("window_start"),
                            "content_slug")
            .agg(F.count_distinct("app_result_id").alias("readings"),
                 F.count_distinct("patient_id").alias("patients")))


def stream_hourly_reading_counts(spark: SparkSession, feed_dir: str, root: str | None = None, **kw
                                 ) -> DataFrame:
    """Newly recorded readings per hour of creation and slug; late arrivals counted in their hour."""
    job = _Job(spark, feed_dir, "stream_hourly", root, **kw)
    job.run(_dedupe_into(job, "inserts", F.col("op") == "insert"))
    return hourly_counts(job.wh.read("inserts", schemas.RESULT_CHANGES))


# ---------------------------------------------------------------- heart-rate windows
VERSIONS = "reading_versions"
DELETED = "deleted_readings"


def _track_versions(job: _Job, where=None):
    """Latest non-delete version per reading, plus the set of deleted readings."""
    def process(df, batch_id):
        src = df if where is None else df.where(where)
        upsert_latest(job.wh, VERSIONS, src.where(F.col("op") != "delete"), ["app_result_id"],
                      ["modified_time", "change_id"], schemas.RESULT_CHANGES)
        gone = df.where(F.col("op") == "delete").select("app_result_id", "created_time").dropDuplicates(
            ["app_result_id"])
        job.wh.delete_insert(DELETED, gone, ["app_result_id"], T.StructType([
            T.StructField("app_result_id", T.LongType()), T.StructField("created_time", T.TimestampNTZType())]))
    return process


def _live_versions(job: _Job) -> DataFrame:
    versions = job.wh.read(VERSIONS, schemas.RESULT_CHANGES)
    deleted = job.wh.read(DELETED, T.StructType([T.StructField("app_result_id", T.LongType()),
                                                  T.StructField("created_time", T.TimestampNTZType())]))
    if deleted is not None:
        versions = versions.join(deleted.select("app_result_id"), "app_result_id", "left_anti")
    return versions


def stream_heart_rate_windows(spark: SparkSession, feed_dir: str, root: str | None = None, **kw) -> DataFrame:
    """Per patient and hour: heart-rate readings, min, max and mean."""
    job = _Job(spark, feed_dir, "stream_hr_windows", root, **kw)
    job.run(_track_versions(job, (F.col("content_slug") == "heart_rate") | (F.col("op") == "delete")))
    v = _live_versions(job).where(F.col("payload.int_value").isNotNull())
    bpm = F.col("payload.int_value")
    return (v.groupBy("patient_id", F.date_trunc("hour", "created_time").cast("timestamp_ntz")
                      .alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min(bpm).alias("min_bpm"),
                 F.max(bpm).alias("max_bpm"), F.avg(bpm).alias("avg_bpm")))


# ---------------------------------------------------------------- sessions
def stream_patient_sessions(spark: SparkSession, feed_dir: str, root: str | None = None,
                            gap_minutes: float = 30.0, **kw) -> DataFrame:
    """Wear sessions per patient: recorded readings separated by gaps of inactivity."""
    job = _Job(spark, feed_dir, "stream_sessions", root, **kw)
    job.run(_dedupe_into(job, "inserts", (F.col("op") == "insert") & F.col("patient_id").isNotNull()))
    ev = job.wh.read("inserts", schemas.RESULT_CHANGES)
    return sessionize(ev, "patient_id", "created_time", gap_minutes * 60, "app_result_id")


# ---------------------------------------------------------------- latest state
def latest_state(current: DataFrame) -> DataFrame:
    """Per (patient, slug): the newest live reading (ties by greater id) and its rendered value."""
    live = current.where((F.col("op") != "delete") & F.col("patient_id").isNotNull()
                         & F.col("content_slug").isNotNull())
    picked = live.groupBy("patient_id", "content_slug").agg(F.max_by(
        F.struct("app_result_id", "created_time", "modified_time",
                 render_payload("polymorphic_type", "payload").alias("value")),
        F.struct("created_time", "app_result_id")).alias("_r"))
    return picked.select("patient_id", "content_slug", "_r.app_result_id", "_r.created_time",
                         "_r.modified_time", "_r.value")


def stream_latest_reading_state(spark: SparkSession, feed_dir: str, root: str | None = None, **kw
                                ) -> DataFrame:
    """Per patient and slug, the most recent live reading and its value."""
    job = _Job(spark, feed_dir, "stream_latest_state", root, **kw)

    def process(df, batch_id):
        upsert_latest(job.wh, "current_versions", df, ["app_result_id"], ["modified_time", "change_id"],
                      schemas.RESULT_CHANGES)

    job.run(process)
    return latest_state(job.wh.read("current_versions", schemas.RESULT_CHANGES))


# ---------------------------------------------------------------- quarantine
QUARANTINE = T.StructType([T.StructField("change_id", T.LongType()),
                           T.StructField("app_result_id", T.LongType()),
                           T.StructField("reason", T.StringType()),
                           T.StructField("created_time", T.TimestampNTZType())])


def bad_change_reason(df: DataFrame) -> F.Column:
    """First applicable reason a non-delete change cannot be loaded (NULL when it can)."""
    t = F.col("polymorphic_type")
    p = F.col("payload")
    known = F.coalesce(t.isin(*[s.polymorphic_type for s in schemas.SUBTYPES]), F.lit(False))
    missing = (F.when(t == "IntegerAppResult", p.getField("int_value").isNull())
               .when(t == "DateTimeAppResult", p.getField("ts_value").isNull())
               .when(t == "RangeAppResult", p.getField("from_value").isNull() & p.getField("to_value").isNull()))
    bad_range = ((t == "RangeAppResult") & p.getField("from_value").isNotNull()
                 & p.getField("to_value").isNotNull() & (p.getField("from_value") > p.getField("to_value")))
    slug = F.col("content_slug")
    return (F.when(F.col("op") == "delete", F.lit(None))
            .when(slug.isNull() | (F.trim(slug) == ""), F.lit("null_slug"))
            .when(~known, F.lit("unknown_type"))
            .when(F.coalesce(missing, F.lit(False)), F.lit("missing_value"))
            .when(F.coalesce(bad_range, F.lit(False)), F.lit("bad_range")))


def stream_quarantine_bad_changes(spark: SparkSession, feed_dir: str, root: str | None = None, **kw
                                  ) -> DataFrame:
    """Route unloadable feed rows to a quarantine with a reason; pass the rest on."""
    job = _Job(spark, feed_dir, "stream_quarantine", root, **kw)

    def process(df, batch_id):
        d = df.dropDuplicates(["change_id"]).withColumn("reason", bad_change_reason(df))
        job.wh.delete_insert("quarantine", d.where(F.col("reason").isNotNull()).select(
            "change_id", "app_result_id", "reason", "created_time"), ["change_id"], QUARANTINE)
        job.wh.delete_insert("good_changes", d.where(F.col("reason").isNull()).drop("reason"),
                             ["change_id"], schemas.RESULT_CHANGES)

    job.run(process)
    q = job.wh.read("quarantine", QUARANTINE)
    if q is None:
        return spark.createDataFrame([], "change_id bigint, app_result_id bigint, reason string")
    return q.select("change_id", "app_result_id", "reason")

