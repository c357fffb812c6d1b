"""Data-quality checks and the gate between warehouse layers.

Each check returns the violating rows and passes when there are none.  The
gate runs one aggregate per table that counts every check's failures at once,
so testing a table costs one scan (plus one aggregate per uniqueness test).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per repeated non-NULL value (all parts non-NULL), with its count."""
    nn = df
    for c in cols:
        nn = nn.where(F.col(c).isNotNull())
    return nn.groupBy(*cols).count().where(F.col("count") > 1)


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child values with no matching parent value."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is false (a NULL result passes)."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


@dataclass(frozen=True)
class Test:
    table_name: str
    test_name: str          # 'not_null', 'unique' or 'relationships'
    column_name: str
    parent: str | None = None   # for relationships: the parent table
    field: str | None = None    # for relationships: the parent column


def run_tests(tables: dict[str, DataFrame], tests: list[Test],
              row_counts: dict | None = None) -> list[tuple[Test, int]]:
    """Failures of each test: NULL rows, repeated values or orphan values.

    The not-null tests of a table (and, when ``row_counts`` is given, its row
    count) come from a single aggregate over it.
    """
    out = []
    by_table: dict[str, list[Test]] = {}
    for t in tests:
        by_table.setdefault(t.table_name, []).append(t)
    _key_tests_together(tables, by_table, out, row_counts)
    for name, ts in by_table.items():
        df = tables.get(name)
        if df is None:
            continue
        nn = [t for t in ts if t.test_name == "not_null"]
        uq = [t for t in ts if t.test_name == "unique"]
        counts: dict = {}
        if len(uq) == 1:
            # One job for the table: group by the unique column, then count rows,
            # NULLs of every not-null column and repeated non-NULL keys.  Texts are
            # shuffled as hashes; only if one repeats are the texts themselves compared.
            key = uq[0].column_name
            hashed = isinstance(df.schema[key].dataType, T.StringType)
            g = df.groupBy((F.xxhash64(key) if hashed else F.col(key)).alias("_k"),
                           F.col(key).isNotNull().alias("_set")).agg(F.count(F.lit(1)).alias("_c"),
                                    *[F.count_if(F.col(t.column_name).isNull()).alias(f"n{i}")
                                      for i, t in enumerate(nn)])
            row = g.agg(F.sum("_c").alias("rows"),
                        F.count_if(F.col("_set") & (F.col("_c") > 1)).alias("dups"),
                        *[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(nn))]).first()
            counts = {t: int(row[f"n{i}"] or 0) for i, t in enumerate(nn)}
            repeated = int(row["dups"] or 0)
            counts[uq[0]] = check_unique(df, [key]).count() if hashed and repeated else repeated
            if row_counts is not None:
                row_counts[name] = int(row["rows"] or 0)
        elif nn or uq or row_counts is not None:
            row = df.agg(F.count(F.lit(1)).alias("n"),
                         *[F.count_if(F.col(t.column_name).isNull()).alias(f"c{i}")
                           for i, t in enumerate(nn)]).first()
            counts = {t: int(row[f"c{i}"]) for i, t in enumerate(nn)}
            if row_counts is not None:
                row_counts[name] = int(row["n"])
        for t in ts:
            if t.test_name in ("not_null", "unique") and t in counts:
                out.append((t, counts[t]))
            elif t.test_name == "unique":
                out.append((t, check_unique(df, [t.column_name]).count()))
            elif t.test_name == "relationships":
                parent = tables.get(t.parent)
                if parent is None:
                    parent = df.sparkSession.createDataFrame(
                        [], T.StructType([T.StructField(t.field, df.schema[t.column_name].dataType)]))
                out.append((t, check_relationship(df, t.column_name, parent, t.field).count()))
    return out


def _key_tests_together(tables: dict[str, DataFrame], by_table: dict[str, list[Test]], out: list,
                        row_counts: dict | None) -> None:
    """Tables tested only for a NULL-free, unique key column (the landing layer):
    all of them in one job over a union of their keys.  Handled tables are
    removed from ``by_table``."""
    group = {}
    for name, ts in by_table.items():
        kinds = sorted(t.test_name for t in ts)
        cols = {t.column_name for t in ts}
        df = tables.get(name)
        if df is not None and kinds == ["not_null", "unique"] and len(cols) == 1:
            group[name] = (ts, cols.pop())
    types = {tables[n].schema[c].dataType for n, (_, c) in group.items()}
    if len(group) < 2 or len(types) != 1:
        return
    keys = None
    for name, (_, col) in group.items():
        part = tables[name].select(F.lit(name).alias("_t"), F.col(col).alias("_k"))
        keys = part if keys is None else keys.unionByName(part)
    stats = (keys.groupBy("_t", "_k").count()
             .groupBy("_t").agg(F.sum("count").alias("rows"),
                                F.sum(F.when(F.col("_k").isNull(), F.col("count"))).alias("nulls"),
                                F.count_if(F.col("_k").isNotNull() & (F.col("count") > 1)).alias("dups"))
             .collect())
    found = {r["_t"]: r for r in stats}
    for name, (ts, _) in group.items():
        r = found.get(name)
        for t in ts:
            n = 0 if r is None else int((r["nulls"] if t.test_name == "not_null" else r["dups"]) or 0)
            out.append((t, n))
        if row_counts is not None:
            row_counts[name] = 0 if r is None else int(r["rows"] or 0)
        del by_table[name]


def test_report(results: list[tuple[Test, int]], spark) -> DataFrame:
    rows = [(t.table_name, t.test_name, t.column_name, int(n), n == 0) for t, n in results]
    schema = "table_name string, test_name string, column_name string, failures bigint, passed boolean"
    return spark.createDataFrame(rows, schema)


class QualityGateFailed(RuntimeError):
    def __init__(self, table: str, failures: list[tuple[Test, int]]):
        super().__init__(f"{table}: {sum(1 for _, n in failures if n)} failing tests")
        self.table = table
        self.failures = failures
