"""Scalar column expressions: keys, value rendering, content labels and type normalisation.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands in for a NULL part of a surrogate key (the convention of the
# dbt_utils surrogate-key macro, which the warehouse keys must reproduce).
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Display name and description of each known content slug.  Slugs match exactly
# (case and spaces count); anything else is labelled Unknown.
CONTENT_LABELS = {
    "activity_start": ("Activity Start", "When user starts activity"),
    "heart_rate": ("Heart Rate", "User's heart rate"),
    "sleep_quality": ("Sleep Quality", "User's sleep quality score"),
    "steps": ("Steps", "Number of steps taken"),
    "stress_level": ("Stress Level", "User's reported stress"),
}
UNKNOWN_NAME = "Unknown"
UNKNOWN_DESCRIPTION = "Unknown content type"
KNOWN_SLUGS = tuple(CONTENT_LABELS)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts replaced."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_KEY_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def render_integer(c: str | Column) -> Column:
    """Integer as decimal text, e.g. ``72`` or ``-1``."""
    return _col(c).cast("long").cast("string")


def render_timestamp(c: str | Column) -> Column:
    """Time as ``YYYY-MM-DD HH:MM:SS[.fraction]+00``.

    The fraction keeps microseconds without trailing zeros and is omitted when
    zero, which is what Spark's cast to text produces; the session must be in UTC
    for instants, and naive times render their wall-clock value either way.
    """
    return F.concat(_col(c).cast("string"), F.lit("+00"))


def render_range(lo: str | Column, hi: str | Column) -> Column:
    """Bounds as ``lo - hi``; NULL when either bound is NULL."""
    return F.concat(render_integer(lo), F.lit(" - "), render_integer(hi))


def content_name(slug: str | Column) -> Column:
    """Display name of a slug; ``Unknown`` for unknown, variant and NULL slugs."""
    s = _col(slug)
    expr = F
    for known, (name, _desc) in CONTENT_LABELS.items():
        expr = expr.when(s == F.lit(known), F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_NAME))


def content_description(slug: str | Column) -> Column:
    """Description of a slug; ``Unknown content type`` otherwise."""
    s = _col(slug)
    expr = F
    for known, (_name, desc) in CONTENT_LABELS.items():
        expr = expr.when(s == F.lit(known), F.lit(desc))
    return expr.otherwise(F.lit(UNKNOWN_DESCRIPTION))


def is_known_slug(slug: str | Column) -> Column:
    s = _col(slug)
    return F.coalesce(s.isin(*KNOWN_SLUGS), F.lit(False))


def as_instant(c: str | Column) -> Column:
    """A naive time read as a UTC instant (requires a UTC session)."""
    return _col(c).cast(T.TimestampType())


def as_naive(c: str | Column) -> Column:
    """An instant as its UTC wall-clock time (requires a UTC session)."""
    return _col(c).cast(T.TimestampNTZType())


def naive_literal(text: str) -> Column:
    """A naive timestamp literal; folded to a constant so that it pushes down."""
    return F.lit(text).cast(T.TimestampNTZType())


def instant_literal(text: str) -> Column:
    return F.lit(text).cast(T.TimestampType())


def digits_only(c: str | Column) -> Column:
    """True when the text is an optional minus sign followed by ASCII digits only."""
    return F.coalesce(_col(c).rlike(r"^-?[0-9]+\z"), F.lit(False))


def stamp_lineage(df, load_id: str, keys: list[str]):
    """Add ``_load_id`` (the run) and a deterministic ``_row_id`` unique per row."""
    return df.withColumns({
        "_load_id": F.lit(load_id),
        "_row_id": F.md5(F.concat_ws("|", F.lit(load_id),
                                     *[F.coalesce(F.col(k).cast("string"), F.lit(SURROGATE_KEY_NULL))
                                       for k in keys])),
    })


def default_timestamps(df, now: str | None = None, cols=("created_time", "modified_time")):
    """Fill missing creation and change times with the run's start time."""
    fill = naive_literal(now) if now else F.current_timestamp().cast(T.TimestampNTZType())
    return df.withColumns({c: F.coalesce(F.col(c), fill) for c in cols})


def render_payload(polymorphic_type: str | Column, payload: str | Column) -> Column:
    """Render a feed payload as staging renders a value of that reading's type."""
    t = _col(polymorphic_type)
    p = _col(payload)
    return (F.when(t == "IntegerAppResult", render_integer(p.getField("int_value")))
             .when(t == "DateTimeAppResult", render_timestamp(p.getField("ts_value")))
             .when(t == "RangeAppResult", render_range(p.getField("from_value"), p.getField("to_value"))))
