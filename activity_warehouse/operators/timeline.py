"""Per-entity time-ordered operators that never gather one entity's whole history.

Ordered work is partitioned by (entity, day) or (entity, hour).  What crosses a
bucket boundary is carried by a small per-(entity, bucket) summary table,
ordered per entity; that table has one row per active bucket, so even the
entity that owns a tenth of all rows contributes only as many rows as it has
active buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _micros(col: str) -> F.Column:
    return F.unix_micros(F.col(col).cast("timestamp"))


def sessionize(events: DataFrame, entity: str, time_col: str, gap_seconds: float,
               count_distinct_col: str, bucket_us: int = 3_600_000_000) -> DataFrame:
    """Sessions of consecutive events less than ``gap_seconds`` apart.

    Returns (entity, session_start, session_end, readings) where readings counts
    the distinct ``count_distinct_col`` values of the session.  Ordered work runs
    inside (entity, bucket) partitions (an hour by default).
    """
    gap_us = int(gap_seconds * 1_000_000)
    ev = events.select(entity, time_col, count_distinct_col).withColumn("_t", _micros(time_col))
    ev = ev.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_us)))
    w_in = Window.partitionBy(entity, "_bucket").orderBy("_t")
    ev = ev.withColumn("_prev", F.lag("_t").over(w_in))
    # First and last event of each (entity, bucket); the previous active bucket's
    # last event decides whether the bucket's first event opens a session.
    buckets = ev.groupBy(entity, "_bucket").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    w_bucket = Window.partitionBy(entity).orderBy("_bucket")
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(w_bucket))
    buckets = buckets.withColumn("_opens", F.col("_prev_last").isNull()
                                 | ((F.col("_first") - F.col("_prev_last")) >= F.lit(gap_us)))
    ev = ev.join(buckets.select(entity, "_bucket", "_first", "_opens"), [entity, "_bucket"])
    is_start = F.when(F.col("_prev").isNull(), F.col("_opens")).otherwise(
        (F.col("_t") - F.col("_prev")) >= F.lit(gap_us))
    ev = ev.withColumn("_start", F.when(is_start, F.col("_t")))
    # A range frame, so readings tied in time all see a session start among them.
    running = (Window.partitionBy(entity, "_bucket").orderBy("_t")
               .rangeBetween(Window.unboundedPreceding, 0))
    ev = ev.withColumn("_in_bucket_start", F.max("_start").over(running))
    # Latest session start of each bucket, carried forward to buckets whose first
    # event continues a session that began earlier.
    bucket_last_start = ev.groupBy(entity, "_bucket").agg(F.max("_start").alias("_bucket_start"))
    carry_w = Window.partitionBy(entity).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_last_start = bucket_last_start.withColumn("_carried", F.max("_bucket_start").over(carry_w))
    ev = ev.join(bucket_last_start.select(entity, "_bucket", "_carried"), [entity, "_bucket"])
    ev = ev.withColumn("_session", F.coalesce("_in_bucket_start", "_carried"))
    return (ev.groupBy(entity, "_session")
            .agg(F.min(time_col).alias("session_start"), F.max(time_col).alias("session_end"),
                 F.count_distinct(count_distinct_col).alias("readings"))
            .select(entity, "session_start", "session_end", "readings"))


def exact_quantile_by_group(df: DataFrame, groups: list[str], value: str, q: float,
                            accuracy: int = 10000) -> DataFrame:
    """Per group, the smallest value v with at least ``q`` of the group's values <= v.

    Exact without sorting whole groups: an approximate quantile (rank error at
    most n/accuracy) brackets the answer, rows below the bracket are only
    counted, and only the few rows inside it are ranked.
    """
    eps = 2.0 / accuracy
    lo_q, hi_q = max(q - eps, 0.0), min(q + eps, 1.0)
    stats = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, lo_q, accuracy).alias("_lo"),
        F.percentile_approx(value, hi_q, accuracy).alias("_hi"))
    stats = stats.withColumn("_rank", F.ceil(F.col("_n") * F.lit(q)).cast("long"))
    j = df.join(stats, groups)
    below = j.groupBy(*groups).agg(F.count_if(F.col(value) < F.col("_lo")).alias("_below"))
    cand = j.where((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
    w = Window.partitionBy(*groups).orderBy(value)
    cand = cand.withColumn("_pos", F.row_number().over(w)).join(below, groups)
    picked = cand.where(F.col("_pos") + F.col("_below") == F.greatest(F.col("_rank"), F.lit(1)))
    return picked.select(*groups, F.col(value).alias("quantile"))


def trailing_window_stats(df: DataFrame, entity: str, time_col: str, value: str, span_us: int,
                          bucket_us: int = 3_600_000_000) -> DataFrame:
    """Count and mean of each row's entity values with time in [t - span, t] (ends inclusive).

    Exact, and no task holds more than one (entity, bucket) of rows however
    skewed the entities are.  With C(x) the count (and sum) of an entity's rows
    at or before x, the frame is C(t) minus the rows strictly before t - span.
    Both prefix values are the entity's totals of earlier buckets (a running
    sum over a one-row-per-bucket table) plus a running sum inside the bucket.
    The lower end is a query row placed in the bucket of t - span.

    ``df`` must have a unique ``row_id``-like first column; returns that column,
    ``window_rows`` and ``window_mean``.
    """
    key = df.columns[0]
    t = F.unix_micros(F.col(time_col).cast("timestamp"))
    base = df.select(key, entity, t.alias("_t"), F.col(value).cast("long").alias("_v"))
    rows = base.select(key, entity, "_t", "_v", F.lit(1).alias("_kind"))
    lows = base.select(key, entity, (F.col("_t") - F.lit(span_us)).alias("_t"),
                       F.lit(None).cast("long").alias("_v"), F.lit(0).alias("_kind"))
    both = rows.unionByName(lows).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us)))
    per_bucket = both.groupBy(entity, "_b").agg(F.sum("_kind").alias("_n"),
                                                F.sum(F.coalesce("_v", F.lit(0))).alias("_s"))
    before = Window.partitionBy(entity).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(entity, "_b",
                                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
                                F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s0"))
    j = both.join(carried, [entity, "_b"])
    w = Window.partitionBy(entity, "_b").orderBy("_t")
    le = w.rangeBetween(Window.unboundedPreceding, 0)
    lt = w.rangeBetween(Window.unboundedPreceding, -1)
    v = F.coalesce("_v", F.lit(0))
    zero = F.lit(0)
    j = j.select(key, "_kind",
                 (F.col("_n0") + F.coalesce(F.when(F.col("_kind") == 1, F.sum("_kind").over(le))
                                            .otherwise(F.sum("_kind").over(lt)), zero)).alias("_cn"),
                 (F.col("_s0") + F.coalesce(F.when(F.col("_kind") == 1, F.sum(v).over(le))
                                            .otherwise(F.sum(v).over(lt)), zero)).alias("_cs"))
    out = j.groupBy(key).agg(
        (F.sum(F.when(F.col("_kind") == 1, F.col("_cn")))
         - F.sum(F.when(F.col("_kind") == 0, F.col("_cn")))).alias("window_rows"),
        (F.sum(F.when(F.col("_kind") == 1, F.col("_cs")))
         - F.sum(F.when(F.col("_kind") == 0, F.col("_cs")))).alias("_sum"))
    return out.select(key, F.col("window_rows").cast("long"),
                      (F.col("_sum") / F.col("window_rows")).cast("double").alias("window_mean"))


def totals_before(points: DataFrame, events: DataFrame, entity: str, time_col: str, measures: list[str],
                  bucket_us: int = 3_600_000_000) -> DataFrame:
    """Each point with the totals of its entity's measures (longs) at times strictly before its own.

    The difference between two points is the total of the stretch from the first (inclusive) to
    the second (exclusive), so windows of any length cost two points each, however many events
    they hold.  Ordered work runs inside (entity, bucket) partitions; one row per active bucket
    carries the totals on.  Rows without a time are left out.
    """
    kept = [c for c in points.columns if c not in (entity, time_col)]
    both = points.select(entity, time_col, F.struct(*kept).alias("_point"), *(
        F.lit(0).cast("long").alias(m) for m in measures)).unionByName(
        events.select(entity, time_col, *measures), allowMissingColumns=True).where(F.col(time_col).isNotNull())
    both = both.withColumn("_t", _micros(time_col)).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us)))
    earlier = Window.partitionBy(entity).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(entity, "_b").agg(*(F.sum(m).alias(m) for m in measures)).select(
        entity, "_b", *(F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_{m}") for m in measures))
    inside = Window.partitionBy(entity, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    return both.withColumns({m: F.coalesce(F.sum(m).over(inside), F.lit(0)) for m in measures}).where(
        "_point is not null").join(carried, [entity, "_b"]).select(
        entity, time_col, "_point.*", *((F.col(m) + F.col(f"_{m}")).alias(m) for m in measures))


def greatest_open(points: DataFrame, spans: DataFrame, entity: str, time_col: str, opens: str, closes: str,
                  value: str, longest_us: int) -> DataFrame:
    """Each point with the greatest ``value`` among its entity's spans open at its time, or NULL.

    A span is open after ``opens`` and up to ``closes`` (microseconds), ``longest_us`` at most.
    It is covered by aligned blocks of 1, 2, 4, ... microseconds, at most two of each size, and
    each block keeps only its greatest value.  A point looks up the one block of each size
    that it lies in, so however many spans an entity has open, no point meets them one by one.
    """
    sizes = F.sequence(F.lit(0), F.lit(int(longest_us).bit_length()))

    def halved(x: F.Column, times: F.Column) -> F.Column:
        return F.call_function("shiftright", x, times)

    def edges(k: F.Column) -> F.Column:
        low, high = -halved(-(F.col(opens) + 1), k), halved(F.col(closes) + 1, k)
        return F.array(*(F.when((low < high) & (edge.bitwiseAND(1) == 1), F.struct(k.alias("size"), block.alias("block")))
                         for edge, block in ((low, low), (high, high - 1))))

    cover = F.filter(F.flatten(F.transform(sizes, edges)), lambda b: b.isNotNull())
    blocks = spans.select(entity, value, F.explode(cover).alias("_b")).groupBy(
        entity, F.col("_b.size").alias("_size"), F.col("_b.block").alias("_block")).agg(F.max(value).alias(value))
    around = F.transform(sizes, lambda k: F.struct(k.alias("size"), halved(_micros(time_col), k).alias("block")))
    asked = points.withColumn("_b", F.explode(around)).select(
        *points.columns, F.col("_b.size").alias("_size"), F.col("_b.block").alias("_block"))
    return asked.join(blocks, [entity, "_size", "_block"], "left").groupBy(*points.columns).agg(F.max(value).alias(value))
