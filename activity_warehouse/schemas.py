"""Declared schemas of the application, landing and model tables, and the subtype specs.

The application stores each reading as one parent row in ``app_results`` plus one
typed child row whose table depends on ``polymorphic_type``.  A :class:`Subtype`
describes one such shape; every extract, landing table and rendering rule is
driven by these three specs rather than by per-shape code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Read schemas of the application tables.  Ids are stored as 64-bit integers.
APP_RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("polymorphic_type", T.StringType()),
    T.StructField("created_time", T.TimestampNTZType()),
    T.StructField("modified_time", T.TimestampNTZType()),
    T.StructField("content_slug", T.StringType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
])

INTEGER_APP_RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("app_result_id", T.LongType()),
    T.StructField("value", T.IntegerType()),
])

DATETIME_APP_RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("app_result_id", T.LongType()),
    T.StructField("value", T.TimestampNTZType()),
])

RANGE_APP_RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("app_result_id", T.LongType()),
    T.StructField("from_value", T.IntegerType()),
    T.StructField("to_value", T.IntegerType()),
])

PAYLOAD = T.StructType([
    T.StructField("int_value", T.IntegerType()),
    T.StructField("ts_value", T.TimestampNTZType()),
    T.StructField("from_value", T.IntegerType()),
    T.StructField("to_value", T.IntegerType()),
    T.StructField("text_value", T.StringType()),
])

RESULT_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("app_result_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("polymorphic_type", T.StringType()),
    T.StructField("content_slug", T.StringType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("created_time", T.TimestampNTZType()),
    T.StructField("modified_time", T.TimestampNTZType()),
    T.StructField("arrived_time", T.TimestampNTZType()),
    T.StructField("payload", PAYLOAD),
])

ACCESS_GRANTS = T.StructType([
    T.StructField("grant_id", T.LongType()),
    T.StructField("partner_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("content_slugs", T.ArrayType(T.StringType())),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])

PARTNERS = T.StructType([
    T.StructField("partner_id", T.LongType()),
    T.StructField("partner_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("domain", T.StringType()),
])

SOURCE_SCHEMAS = {
    "app_results": APP_RESULTS,
    "integer_app_results": INTEGER_APP_RESULTS,
    "datetime_app_results": DATETIME_APP_RESULTS,
    "range_app_results": RANGE_APP_RESULTS,
    "result_changes": RESULT_CHANGES,
    "access_grants": ACCESS_GRANTS,
    "partners": PARTNERS,
}

# The application's own DDL: the columns it declares (all NOT NULL), used by the
# constraint and drift checks.  patient_id and device_id are outside it.
DECLARED_APPLICATION = {
    "app_results": T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("polymorphic_type", T.StringType()),
        T.StructField("created_time", T.TimestampNTZType()),
        T.StructField("modified_time", T.TimestampNTZType()),
        T.StructField("content_slug", T.StringType()),
    ]),
    "integer_app_results": T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("app_result_id", T.IntegerType()),
        T.StructField("value", T.IntegerType()),
    ]),
    "datetime_app_results": T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("app_result_id", T.IntegerType()),
        T.StructField("value", T.TimestampNTZType()),
    ]),
    "range_app_results": T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("app_result_id", T.IntegerType()),
        T.StructField("from_value", T.IntegerType()),
        T.StructField("to_value", T.IntegerType()),
    ]),
}

CHILD_TABLES = ("integer_app_results", "range_app_results", "datetime_app_results")


@dataclass(frozen=True)
class Subtype:
    """One value shape of the polymorphic reading."""

    polymorphic_type: str
    child_table: str
    landing_table: str
    activity_type: str
    value_columns: tuple[str, ...]
    landing_value_types: tuple[T.DataType, ...]


INTEGER = Subtype("IntegerAppResult", "integer_app_results", "stg_integer_app_results",
                  "integer", ("value",), (T.LongType(),))
DATETIME = Subtype("DateTimeAppResult", "datetime_app_results", "stg_date_time_app_results",
                   "date_time", ("value",), (T.TimestampType(),))
RANGE = Subtype("RangeAppResult", "range_app_results", "stg_range_app_results",
                "range", ("from_value", "to_value"), (T.LongType(), T.LongType()))

SUBTYPES = (INTEGER, RANGE, DATETIME)
SUBTYPE_BY_TYPE = {s.polymorphic_type: s for s in SUBTYPES}
SUBTYPE_BY_TABLE = {s.child_table: s for s in SUBTYPES}


def landing_schema(spec: Subtype) -> T.StructType:
    """Schema of a landing table: parent columns, typed values, lineage columns."""
    fields = [
        T.StructField("app_result_id", T.LongType()),
        T.StructField("content_slug", T.StringType()),
        T.StructField("created_time", T.TimestampType()),
        T.StructField("modified_time", T.TimestampType()),
    ]
    fields += [T.StructField(c, t) for c, t in zip(spec.value_columns, spec.landing_value_types)]
    fields += [T.StructField("_load_id", T.StringType()), T.StructField("_row_id", T.StringType())]
    return T.StructType(fields)


def widened(schema: T.StructType, parent_columns: tuple[str, ...] = ()) -> T.StructType:
    """A warehouse table's schema, followed by columns carried along from ``app_results``."""
    return T.StructType(list(schema.fields) + [APP_RESULTS[c] for c in parent_columns])


# The seven-column contract of the staging table.
STAGING = T.StructType([
    T.StructField("user_activity_key", T.StringType()),
    T.StructField("app_result_id", T.LongType()),
    T.StructField("content_slug", T.StringType()),
    T.StructField("created_time", T.TimestampType()),
    T.StructField("modified_time", T.TimestampType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("value", T.StringType()),
])

FACT = T.StructType([f for f in STAGING.fields if f.name != "activity_type"])

DIMENSION = T.StructType([
    T.StructField("content_slug", T.StringType()),
    T.StructField("content_name", T.StringType()),
    T.StructField("description", T.StringType()),
])

LANDING_TABLES = tuple(s.landing_table for s in SUBTYPES)
STAGING_TABLE = "stg_user_activity"
DIMENSION_TABLE = "dim_content"
FACT_TABLE = "fct_user_activity"
