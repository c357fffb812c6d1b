"""Warehouse tables on plain Parquet: full replace and keyed delete-insert.

Plain Parquet has no MERGE, and overwriting a path that the same plan reads
destroys it.  Every write therefore goes in two steps:

1. the new contents of the affected partitions are written to a staged copy
   under ``_pending/<table>/<load_id>`` and recorded in the journal as staged;
2. the staged copy is published into the table with a dynamic partition
   overwrite (only the partitions it holds are replaced) and recorded as
   published.

A run that stops between the steps leaves a staged-but-unpublished entry; the
next write to the table (or :meth:`Warehouse.recover`) replays that publish first,
so no batch is lost or doubled; one that a later full replacement has overtaken is
void.  A table's first load has no rows to protect: it is staged in the table's own folder,
which counts as missing until the journal says that it is published.  Once the journal
says so, the run removes its staged copies.  Marks (high-water marks) are always read from the published
tables, so they never run ahead of published data.  Only one writer per
warehouse is assumed.

Tables keyed by reading are partitioned by the creation date of the reading,
which corrections do not change, so a batch of corrections rewrites only the
days it touches.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMN = "created_date"
#: Half of a row is hexadecimal keys, which Zstandard halves and Snappy leaves as they are.
COMPRESSION = "zstd"
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"

_JOURNAL_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("state", T.StringType()),
    # Empty where the rows were staged in the table's own folder.
    T.StructField("staged_path", T.StringType()),
    T.StructField("partitioned", T.BooleanType()),
    T.StructField("full_replace", T.BooleanType()),
    # Order of the entries: files appended to the journal are read back in no
    # particular order, and replays must run oldest first.
    T.StructField("seq", T.LongType()),
    # Folder names of the days that lose all their rows, separated by commas.
    T.StructField("emptied", T.StringType()),
])


class InterruptedWrite(RuntimeError):
    """Raised by the fault hook to stop a run between or inside table writes."""


class Warehouse:
    """A folder of Parquet tables with staged, replayable publishes."""

    def __init__(self, spark: SparkSession, root: str, fault_hook=None):
        self.spark = spark
        self.root = root.rstrip("/")
        # fault_hook(event, table_name) may raise InterruptedWrite to simulate a crash.
        self.fault_hook = fault_hook
        # The journal is small (one row per publish step) and this instance is
        # its only writer, so it is read once and then kept in step in memory.
        self._entries = sorted((r.asDict() for r in self._journal().collect()), key=lambda e: e["seq"])
        self._unwritten: list[tuple] = []
        # Different tables may be written at the same time, from threads of one driver.
        self._lock = threading.Lock()
        # Copies made by this instance that the next journal write makes useless.
        self._spent: list[str] = []
        # Rows that the latest delete_insert of each table replaced.
        self.replaced_rows: dict[str, int] = {}

    # ------------------------------------------------------------------ paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _journal_path(self) -> str:
        return f"{self.root}/_journal"

    def _fault(self, event: str, name: str) -> None:
        if self.fault_hook is not None:
            self.fault_hook(event, name)

    # ------------------------------------------------------------------ reads
    def read(self, name: str, schema: T.StructType | None = None,
             partitioned: bool = True, keep_partition_column: bool = False) -> DataFrame | None:
        """The published table, or None when it was never written.

        With a schema, files written under an older, narrower schema read with
        NULL in the columns they lack.
        """
        if not self.exists(name):
            return None
        reader = self.spark.read
        if schema is not None:
            full = schema
            if partitioned and PARTITION_COLUMN not in schema.fieldNames():
                full = T.StructType(list(schema.fields) + [T.StructField(PARTITION_COLUMN, T.DateType())])
            reader = reader.schema(full)
        else:
            reader = reader.option("mergeSchema", "true")
        df = reader.parquet(self.path(name))
        if PARTITION_COLUMN in df.columns and not keep_partition_column:
            df = df.drop(PARTITION_COLUMN)
        return df

    def read_days(self, name: str, schema: T.StructType, days: list) -> DataFrame:
        """The rows of some days (no rows when the table was never written), with the day
        column; Spark opens these days' folders only."""
        df = self.read(name, schema, keep_partition_column=True)
        if df is None:
            return with_partition_column(self.spark.createDataFrame([], schema))
        return df.where(_in_days(days))

    def exists(self, name: str) -> bool:
        return any(e["table_name"] == name and e["state"] == "published" for e in self._entries)

    # ---------------------------------------------------------------- journal
    def _journal(self) -> DataFrame:
        try:
            return self.spark.read.schema(_JOURNAL_SCHEMA).parquet(self._journal_path())
        except AnalysisException:
            return self.spark.createDataFrame([], _JOURNAL_SCHEMA)

    def _record(self, name, load_id, state, staged_path, partitioned, full_replace, emptied="") -> None:
        """Add a journal entry.

        A 'published' entry is only buffered: it is written together with the
        next entry (or by :meth:`flush`).  If the process dies first, recovery
        replays that latest publish once more, which rewrites the same
        partitions with the same rows and so changes nothing.
        """
        with self._lock:
            last = self._entries[-1]["seq"] if self._entries else 0
            row = (name, load_id, state, staged_path, partitioned, full_replace, max(time.time_ns(), last + 1),
                   emptied)
            self._entries.append(dict(zip(_JOURNAL_SCHEMA.fieldNames(), row)))
            self._unwritten.append(row)
        if state != "published":
            self.flush()

    def flush(self) -> None:
        """Write buffered journal entries."""
        with self._lock:  # appends to one folder must not overlap
            if not self._unwritten:
                return
            # Rows are built from literals on the JVM side (no Python worker needed).
            rows = None
            for row in self._unwritten:
                one = self.spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name)
                                                   for v, f in zip(row, _JOURNAL_SCHEMA.fields)])
                rows = one if rows is None else rows.unionByName(one)
            rows.coalesce(1).write.mode("append").parquet(self._journal_path())
            self._unwritten = []
            spent, self._spent = self._spent, []
        for path in spent:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def pending_publishes(self, name: str | None = None) -> list[dict]:
        """Staged loads whose publish was neither finished nor overtaken by a full replacement."""
        done = {(e["table_name"], e["load_id"]) for e in self._entries if e["state"] == "published"}
        replaced = {e["table_name"]: e["seq"] for e in self._entries if e["full_replace"]}
        return [e for e in self._entries
                if e["state"] == "staged" and (e["table_name"], e["load_id"]) not in done
                and e["seq"] >= replaced.get(e["table_name"], 0) and name in (None, e["table_name"])]

    def recover(self, name: str | None = None) -> list[str]:
        """Replay every unfinished publish (of one table, if named); returns the tables repaired."""
        repaired = []
        for e in self.pending_publishes(name):
            self._publish(e["table_name"], e["load_id"], e["staged_path"], e["partitioned"], e["full_replace"],
                          e["emptied"])
            repaired.append(e["table_name"])
        if repaired:
            self.flush()
        return repaired

    # ----------------------------------------------------------------- writes
    def _publish(self, name, load_id, staged_path, partitioned, full_replace, emptied="") -> None:
        self._fault("during_publish", name)
        if staged_path:
            # An upsert stages its batch and the rows it keeps in two folders of one copy.
            staged = self.spark.read.option("recursiveFileLookup", "true").parquet(staged_path)
            self._write(name, _by_day(staged) if partitioned else staged, partitioned, full_replace)
            for day in filter(None, (emptied or "").split(",")):
                # A dynamic overwrite leaves days alone that it has no rows for.
                nothing = self.spark.createDataFrame([], staged.drop(PARTITION_COLUMN).schema)
                nothing.write.mode("overwrite").parquet(f"{self.path(name)}/{PARTITION_COLUMN}={day}")
        self._fault("after_publish", name)
        self._record(name, load_id, "published", staged_path, partitioned, full_replace, emptied)

    def _write(self, name: str, df: DataFrame, partitioned: bool, full_replace: bool) -> None:
        """Write rows into the table's folder, over the whole table or over the days they are of."""
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        if partitioned:
            mode = "static" if full_replace else "dynamic"
            writer = writer.partitionBy(PARTITION_COLUMN).option("partitionOverwriteMode", mode)
        writer.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, partitioned: bool = True) -> None:
        """Replace the whole table with ``df``."""
        self._fault("before_stage", name)
        if partitioned:
            df = with_partition_column(df)
        if not self.exists(name):
            self._write(name, _by_day(df) if partitioned else df, partitioned, full_replace=True)
            self._publish_staged(name, "", partitioned=partitioned)
            return
        path = self._new_path(name)
        df.write.option("compression", COMPRESSION).parquet(path)
        self._publish_staged(name, path, partitioned=partitioned)
        self._spent.append(path)

    def _first_load(self, name: str, df: DataFrame, read_by_day: bool = False,
                    derive: Callable[[DataFrame], DataFrame] | None = None) -> int:
        """Write and publish a table that doesn't exist yet; returns its rows."""
        rows = _by_day(with_partition_column(df), deal=not read_by_day)
        self._write(name, derive(rows) if derive else rows, partitioned=True, full_replace=True)
        self._publish_staged(name, "")
        # Counted from the files: Spark can drop an observed count from the plan of a load without rows.
        return self.spark.read.schema(rows.schema).parquet(self.path(name)).count()

    def rewrite_days(self, name: str, days: list, contents: DataFrame) -> None:
        """Make ``contents`` the rows of ``days``; all its rows must be of these days.

        ``contents`` may read the table itself: it is written elsewhere first.
        """
        self._fault("before_stage", name)
        if not self.exists(name):
            self._first_load(name, contents)
            return
        path = self._new_path(name)
        _, _, filled = self._materialise(path, with_partition_column(contents))
        self._publish_days(name, path, set(days) - set(filled))

    def _publish_days(self, name: str, path: str, emptied: set) -> None:
        """Publish a staged copy of some days; those in ``emptied`` lose all their rows."""
        folders = sorted(_NULL_DAY if d is None else d.isoformat() for d in emptied)
        self._publish_staged(name, path, full_replace=False, emptied=",".join(folders))
        self._spent.append(path)

    def delete_insert(self, name: str, batch: DataFrame, keys: list[str],
                      schema: T.StructType, days_may_move: bool = False, read_by_day: bool = False,
                      derive: Callable[[DataFrame], DataFrame] | None = None) -> int:
        """Delete target rows whose keys are in the batch, then insert the whole batch.

        A later load stages its batch once, and beside it the rows that stay.  Only the days
        that hold batch rows, or rows the batch replaces, are read back (partition-pruned by a
        literal day list) and rewritten.  Returns the number of batch rows; 0 means
        nothing was written.  How many rows they replaced is counted in the same
        write and kept in ``replaced_rows``.

        A reading's creation time is set once by the source, so a key's day
        never changes and the replaced versions sit on the batch's own days.
        ``days_may_move=True`` drops that assumption: the key and day columns
        of the rest of the table are then scanned for older versions.

        ``read_by_day=True`` says that the batch comes straight from tables of the
        warehouse.  Their files hold one day each, so a first load needs no shuffle.

        ``derive`` adds columns that follow from a row's others.  A first load adds them
        after its shuffle, which random text such as hashes would make much larger.
        """
        self.recover(name)
        self.replaced_rows[name] = 0
        if not self.exists(name):
            return self._first_load(name, batch, read_by_day, derive)
        # The day column comes from the folder names, so filters on it prune
        # whole partitions instead of reading the table.
        target = self.read(name, schema, keep_partition_column=True)
        path = self._new_path(name)
        # Both parts of the staged copy have the same columns.
        staged_batch, n, days = self._materialise(f"{path}/batch", with_partition_column(
            derive(batch) if derive else batch).unionByName(target.limit(0), allowMissingColumns=True))
        if n == 0:
            self._spent.append(path)
            return 0
        batch_days = set(days)
        batch_keys = staged_batch.select(*keys).distinct().withColumn("_taken", F.lit(True))
        if days_may_move:
            days = days + [r[PARTITION_COLUMN] for r in
                     target.where(~_in_days(days)).join(batch_keys, keys, "left_semi")
                     .select(PARTITION_COLUMN).distinct().collect()]
        found = Observation(f"replaced_{uuid.uuid4().hex[:8]}")
        old = target.where(_in_days(days)).join(batch_keys, keys, "left").observe(
            found, F.count("_taken").alias("rows"))
        self._fault("before_stage", name)
        _, _, kept_days = self._materialise(f"{path}/kept", old.where("_taken IS NULL").drop("_taken").unionByName(
            staged_batch.limit(0), allowMissingColumns=True).select(*staged_batch.columns))
        self._publish_days(name, path, set(days) - set(kept_days) - batch_days)
        self.replaced_rows[name] = int(found.get.get("rows") or 0)
        return n

    def delete_keys(self, name: str, keys_df: DataFrame, keys: list[str],
                    schema: T.StructType) -> int:
        """Delete the rows whose keys appear in ``keys_df``; returns rows removed."""
        self.recover(name)
        if not self.exists(name):
            return 0
        target = self.read(name, schema, keep_partition_column=True)
        doomed = keys_df.select(*keys).distinct()
        per_day = target.join(doomed, keys, "left_semi").groupBy(PARTITION_COLUMN).count().collect()
        days = [r[PARTITION_COLUMN] for r in per_day]
        if days:
            self.rewrite_days(name, days, target.where(_in_days(days)).join(doomed, keys, "left_anti"))
        return sum(r["count"] for r in per_day)

    def _materialise(self, path: str, df: DataFrame) -> tuple[DataFrame, int, list]:
        """Write ``df`` to a new folder; its row count and days are observed
        during that write (the day set is small: one entry per calendar day)."""
        obs = Observation(f"materialise_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows"),
                   F.collect_set(F.coalesce(F.col(PARTITION_COLUMN).cast("string"), F.lit(""))).alias("days")
                   ).write.option("compression", COMPRESSION).parquet(path)
        m = obs.get
        days = [None if d == "" else date.fromisoformat(d) for d in (m["days"] or [])]
        return self.spark.read.schema(df.schema).parquet(path), int(m["rows"]), days

    def _new_path(self, name: str) -> str:
        return f"{self.root}/_pending/{name}/{uuid.uuid4().hex}"

    def _publish_staged(self, name: str, path: str, partitioned: bool = True, full_replace: bool = True,
                        emptied: str = "") -> None:
        load_id = path.rsplit("/", 1)[-1] or uuid.uuid4().hex
        self._record(name, load_id, "staged", path, partitioned, full_replace, emptied)
        self._fault("after_stage", name)
        self._publish(name, load_id, path, partitioned, full_replace, emptied)

    def checkpoint_batch(self, name: str, batch: DataFrame) -> DataFrame:
        """Materialise a batch in the warehouse folder and read it back.

        This cuts the batch's lineage from the table it will be written into,
        so the later overwrite never reads its own output, and it keeps the
        batch available for a replay.
        """
        path = f"{self.root}/_batches/{name}/{uuid.uuid4().hex}"
        batch.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(batch.schema).parquet(path)


def _by_day(df: DataFrame, deal: bool = True) -> DataFrame:
    """Rows dealt out, unless they are already, and sorted for a write by day.

    Adaptive rebalancing on the partition column: small days share a task, a large day is
    split, so files come out near the advisory size.  Files sorted by the change cursor keep
    its min/max statistics tight, so later change filters skip most row groups.
    """
    order = [c for c in (PARTITION_COLUMN, "modified_time") if c in df.columns]
    return (df.hint("rebalance", PARTITION_COLUMN) if deal else df).sortWithinPartitions(*order)


def _in_days(days: list) -> F.Column:
    """Membership in a literal list of days, which Spark prunes partitions with."""
    if not days:
        return F.lit(False)
    non_null = [d for d in days if d is not None]
    cond = F.col(PARTITION_COLUMN).isin(*non_null) if non_null else F.lit(False)
    if len(non_null) < len(days):
        cond = cond | F.col(PARTITION_COLUMN).isNull()
    return F.coalesce(cond, F.lit(False))


def days_of(df: DataFrame) -> list:
    """The creation days of some rows: one entry per calendar day."""
    return [r[0] for r in df.select(F.to_date("created_time")).distinct().collect()]


def with_partition_column(df: DataFrame) -> DataFrame:
    if PARTITION_COLUMN in df.columns:
        return df
    return df.withColumn(PARTITION_COLUMN, F.to_date(F.col("created_time")))
