"""Navigation of XML element trees held in variant columns.

An element is an object with ``@`` (its tag), ``@name`` (attributes) and
``$`` (text, its only child element, or an array of children and text
pieces).  All helpers are native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag(e: Column) -> Column:
    """The element's tag name."""
    return F.try_variant_get(e, "$['@']", "string")


def content(e: Column) -> Column:
    """The element's text, only child or array of children, uncast."""
    return F.try_variant_get(e, "$['$']", "variant")


def is_element(x: Column) -> Column:
    return tag(x).isNotNull()


def _is_array(x: Column) -> Column:
    # A content array always holds at least two entries.
    return F.try_variant_get(x, "$[0]", "variant").isNotNull()


def children(e: Column) -> Column:
    """Direct child elements in document order (text pieces dropped)."""
    c = content(e)
    arr = F.try_variant_get(c, "$", "array<variant>")
    return (
        F.when(_is_array(c), F.filter(arr, lambda x: is_element(x)))
        .when(is_element(c), F.array(c))
        .otherwise(F.array().cast("array<variant>"))
    )


def text(e: Column) -> Column:
    """The element's text when it has no child element ('' if empty), else NULL."""
    c = content(e)
    return F.when(e.isNotNull() & ~is_element(c) & ~_is_array(c), F.try_variant_get(c, "$", "string"))


def attribute_count(e: Column) -> Column:
    """Number of attributes (keys beginning with '@' other than the tag)."""
    keys = F.map_keys(F.try_variant_get(e, "$", "map<string,variant>"))
    return F.size(F.filter(keys, lambda k: F.startswith(k, F.lit("@")) & (k != "@")))


def xml_get(e: Column, tag_name: str, n: int = 0) -> Column:
    """The n-th (0-based) direct child with this tag, whole; NULL if there is none."""
    return F.get(F.filter(children(e), lambda x: tag(x) == F.lit(tag_name)), n)


def child_text(e: Column, tag_name: str) -> Column:
    """Text of the first direct child with this tag."""
    return text(xml_get(e, tag_name))


def nth_child(e: Column, i: int | Column) -> Column:
    """The i-th (0-based) direct child element, whatever its tag."""
    return F.get(children(e), i)
