"""JSON bodies as Spark variants.

A body is parsed once into a VARIANT; validity, field reads and the stamped
re-serialisation all work on that one value.  The variant parser is strict:
a leading byte-order mark, single quotes, NaN or truncation all fail, and
``try_parse_json`` turns the failure into NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def body_variant(body: Column) -> Column:
    """The trimmed body as a VARIANT, NULL when it is not valid JSON."""
    return F.try_parse_json(F.trim(body))


def with_body_variant(raw: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus ``_v``, the parsed body, computed once per row.

    The parse sits inside a one-element generator, so filters on fields read
    from ``_v`` stay above it instead of being pushed below and re-parsing
    the body once per referenced field.
    """
    return raw.select(*keep, F.explode(F.array(body_variant(F.col("body")))).alias("_v"))


def object_map(variant: Column) -> Column:
    """The top-level object as ``map<string, variant>``; NULL for non-objects."""
    return F.try_variant_get(variant, "$", "map<string,variant>")


def is_json_object(variant: Column) -> Column:
    """True when the variant holds one JSON object (not null, array or scalar)."""
    return F.coalesce(object_map(variant).isNotNull(), F.lit(False))


def field_text(variant: Column, name: str) -> Column:
    """Field ``name`` as text: numbers give their decimal text, null or absent gives NULL."""
    return F.try_variant_get(variant, f"$.{name}", "string")


def stamped_json(variant: Column, ts_ms: Column) -> Column:
    """The object re-serialised with field ``ts`` set to ``ts_ms``; other fields keep their values."""
    kept = F.map_filter(object_map(variant), lambda k, _v: k != F.lit("ts"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("ts"), ts_ms.cast("variant"))))
