"""Incremental star-schema warehouse for polymorphic wearable readings, on Spark.

Application tables (a parent row per reading plus one typed child row) are
extracted by high-water mark, upserted into landing tables, unified into a
long staging table with text values, and published as a content dimension and
an activity fact, with data-quality gates between the layers.
"""
