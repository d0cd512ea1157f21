"""Text keys and bands used as pivot columns and client attributes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Age bands of the customer mart: (lowest age, highest age or None, label).
AGE_BANDS = (
    (18, 24, "18-24"),
    (25, 34, "25-34"),
    (35, 44, "35-44"),
    (45, 54, "45-54"),
    (55, None, ">=55"),
)
UNDER_AGE_BAND = "<18"


def slug(value: Column) -> Column:
    """Lower-case (full Unicode) and turn each space and '-' into '_'.

    Values that differ only in these respects share a slug, so their counts
    are merged wherever the slug is a key.
    """
    return F.translate(F.lower(value), " -", "__")


def prefixed_slug(prefix: str, value: Column) -> Column:
    """``prefix`` + slug(value); NULL for a NULL value."""
    return F.concat(F.lit(prefix), slug(value))


def age_band(age: Column) -> Column:
    """Age band label; NULL age gives NULL, anything below 18 gives '<18'."""
    expr = F.when(age.isNull(), F.lit(None).cast("string"))
    for low, high, label in AGE_BANDS:
        cond = age >= low if high is None else age.between(low, high)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNDER_AGE_BAND))
