"""Flattening entity-attribute-value rows into typed columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Attribute:
    """One output column: the attribute name, its value column and an optional cast."""

    column: str
    name: str
    value: str
    to_int: bool = False


# The content attributes the model uses; names match exactly, accents included.
CONTENT_ATTRIBUTES = (
    Attribute("category", "Categoría", "string_value"),
    Attribute("duration", "Duración", "decimal_value", to_int=True),
)


def attribute_value(attr: Attribute) -> Column:
    """Greatest value among the group's rows named exactly ``attr.name``.

    Fractional minutes become whole ones by rounding half to even.
    """
    best = F.max(F.when(F.col("attribute_name") == F.lit(attr.name), F.col(attr.value)))
    return (F.bround(best, 0).cast("int") if attr.to_int else best).alias(attr.column)


def flatten(attrs: DataFrame, keys: list[str], attributes=CONTENT_ATTRIBUTES, extra: list[Column] = ()) -> DataFrame:
    """One row per group of ``keys`` with one column per attribute.

    A conditional aggregate flattens all attributes in a single shuffle, where
    a pivot would take two; partial aggregation combines the rows of a hot
    entity before the shuffle. Unlisted names and NULL values are ignored, so
    missing attributes come out NULL and repeated rows change nothing.
    """
    return attrs.groupBy(*keys).agg(*[attribute_value(a) for a in attributes], *extra)
