"""People JSON bodies parsed into variant values on the JVM.

A body qualifies when it holds exactly one JSON value, white space around it
allowed.  Spark's ``try_parse_json`` stops after the first value and ignores
what follows, so the body is parsed inside an array that ends with a sentinel
string: only a body holding exactly one value yields that two-element array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A string no JSON body carries raw: it starts with the control character U+0001.
_SENTINEL = "\u0001end-of-body"
_SENTINEL_JSON = '"\\u0001end-of-body"'

#: A variant holds up to 128 MiB; JSON text takes at least nearly as much room as its variant.
VARIANT_BYTES = 100 << 20

EMPTY, ARRAY, OBJECT, OTHER, INVALID = "empty", "array", "object", "other", "invalid"


def parse_one_value(body: Column) -> Column:
    """The body's single JSON value as a variant; NULL unless the body is exactly one value."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("\n," + _SENTINEL_JSON + "]")))
    ok = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def large_parts(body: Column) -> Column:
    """The elements of a root array as JSON texts, for bodies that are too large for one variant.

    NULL for smaller bodies and unless the body is exactly one array.
    """
    both = F.from_json(F.concat(F.lit("["), body, F.lit("\n," + _SENTINEL_JSON + "]")), "array<string>")
    alone = (F.size(both) == 2) & (F.get(both, 1) == F.lit(_SENTINEL))
    return F.when(F.octet_length(body) > VARIANT_BYTES, F.when(alone, F.from_json(F.get(both, 0), "array<string>")))


def is_blank(body: Column) -> Column:
    """Empty or only JSON white space."""
    return body.rlike(r"^[ \t\n\r]*$")


def layout(body: Column, value: Column) -> Column:
    """empty, array, object, other (one value of another kind) or invalid."""
    first = F.regexp_extract(body, r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(is_blank(body), F.lit(EMPTY))
        .when(value.isNull(), F.lit(INVALID))
        .when(first == "[", F.lit(ARRAY))
        .when(first == "{", F.lit(OBJECT))
        .otherwise(F.lit(OTHER))
    )


def parse_bodies(files: DataFrame) -> DataFrame:
    """Add ``value`` (variant or NULL), ``parts`` and ``layout`` to a frame with ``body``.

    A root array too large for one variant has no value but its elements in
    ``parts``, as texts.  An object that repeats a key keeps the key's last value;
    Spark needs a session setting for that, which is switched on here.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body, parts = F.col("body"), F.col("parts")
    parsed = files.withColumn("value", parse_one_value(body)).withColumn("parts", F.when(F.col("value").isNull(), large_parts(body)))
    return parsed.withColumn("layout", F.when(parts.isNotNull(), F.lit(ARRAY)).otherwise(layout(body, F.col("value"))))


def raw_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per person: the elements of a root array, or the value itself.

    Returns the ``keep`` columns plus ``position`` (0-based index in the root
    array, 0 for a bare value) and ``raw`` (the person's variant).
    """
    keep = keep or ["path", "file_id"]
    large = F.transform("parts", lambda part: F.try_parse_json(part))
    elems = F.when(F.col("parts").isNotNull(), large).when(
        F.col("layout") == ARRAY, F.try_variant_get(F.col("value"), "$", "array<variant>")
    ).otherwise(F.array(F.col("value")))
    return (
        parsed.where(F.col("value").isNotNull() | F.col("parts").isNotNull())
        .select(*keep, F.posexplode(elems).alias("position", "raw"))
    )


def persons_in(layout_col: Column, value: Column, parts: Column | None = None) -> Column:
    """How many raw rows a body yields: array elements, 1 for another value, 0 otherwise."""
    size = F.array_size(F.try_variant_get(value, "$", "array<variant>"))
    if parts is not None:
        size = F.coalesce(size, F.size(parts))
    return (
        F.when(layout_col == ARRAY, size)
        .when(layout_col.isin(OBJECT, OTHER), F.lit(1))
        .otherwise(F.lit(0))
        .cast("long")
    )
