"""Schema management: contracts, appending new columns, and routing unconvertible values.

Type comparison happens before any union or write, because under ANSI rules a
union of a bigint column with a string column resolves to bigint and only fails
at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import digits_only


class ContractViolation(ValueError):
    pass


def enforce_contract(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fail unless the columns equal the contract's names and types; then order them.

    Nullability is not compared (Parquet reads every column back as nullable);
    NULLs are left to the not-null tests.  Unlike ``DataFrame.to`` this never
    casts, drops or fills.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in schema.fields}
    missing = [c for c in wanted if c not in actual]
    extra = [c for c in actual if c not in wanted]
    retyped = [c for c in wanted if c in actual and actual[c] != wanted[c]]
    if missing or extra or retyped:
        raise ContractViolation(f"contract mismatch: missing={missing} extra={extra} retyped={retyped}")
    return df.select(*schema.fieldNames())


def append_new_columns(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Union by name where new columns appear (NULL in old rows) and removed
    columns stay (NULL in new rows); shared columns must have equal types."""
    t = {f.name: f.dataType for f in target.schema.fields}
    d = {f.name: f.dataType for f in delta.schema.fields}
    clash = [c for c in t if c in d and t[c] != d[c]]
    if clash:
        raise ContractViolation(f"columns change type: {clash}")
    return target.unionByName(delta, allowMissingColumns=True)


def widened_schema(old: T.StructType, new: T.StructType) -> T.StructType:
    """``old`` followed by the columns only ``new`` has (types checked to agree)."""
    fields = list(old.fields)
    names = set(old.fieldNames())
    for f in new.fields:
        if f.name in names:
            if old[f.name].dataType != f.dataType:
                raise ContractViolation(f"column {f.name} changes type")
        else:
            fields.append(T.StructField(f.name, f.dataType, True))
    return T.StructType(fields)


def coerce_with_side_column(df: DataFrame, column: str, typed: str, text: str,
                            target_type: T.DataType = T.LongType()) -> DataFrame:
    """Fill ``column`` from ``typed`` or, failing that, a convertible ``text``.

    Text converts only when it is an optional minus sign and ASCII digits (no
    spaces, no decimals).  Text that does not convert goes to
    ``<column>__v_text`` so nothing is lost.
    """
    t = F.col(text)
    convertible = digits_only(t)
    converted = F.when(convertible, F.expr(f"try_cast(`{text}` AS BIGINT)"))
    value = F.coalesce(F.col(typed).cast(target_type), converted.cast(target_type))
    side = F.when(F.col(typed).isNull() & t.isNotNull() & ~(convertible & converted.isNotNull()), t)
    return df.withColumns({column: value, f"{column}__v_text": side})


def schema_drift(table_name: str, actual: T.StructType, declared: T.StructType) -> list[tuple]:
    """(table, column, change, actual_type, declared_type) per differing column.

    Names compare case-insensitively, integer widening is not a change and
    nullability is ignored.
    """
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

    def same(a: T.DataType, d: T.DataType) -> bool:
        if isinstance(a, integral) and isinstance(d, integral):
            order = {T.ByteType: 0, T.ShortType: 1, T.IntegerType: 2, T.LongType: 3}
            return order[type(a)] >= order[type(d)]
        return a == d

    act = {f.name.lower(): f for f in actual.fields}
    dec = {f.name.lower(): f for f in declared.fields}
    rows = []
    for name, f in act.items():
        if name not in dec:
            rows.append((table_name, f.name, "added", f.dataType.simpleString(), None))
        elif not same(f.dataType, dec[name].dataType):
            rows.append((table_name, f.name, "retyped", f.dataType.simpleString(),
                         dec[name].dataType.simpleString()))
    for name, f in dec.items():
        if name not in act:
            rows.append((table_name, f.name, "missing", None, f.dataType.simpleString()))
    return rows
