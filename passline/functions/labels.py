"""Label and identifier normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Identifier of one or more ASCII digits; \z so a trailing newline does not pass.
DIGITS_PATTERN = r"^[0-9]+\z"
# Session id: 8-4-4-4-12 hexadecimal digits of either case, with hyphens.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_digits(col) -> Column:
    """True for one or more ASCII digits only; NULL, empty, ``-1`` and ``1.0`` are not."""
    return F.coalesce(_c(col).rlike(DIGITS_PATTERN), F.lit(False))


def digits_to_long(col) -> Column:
    """A digit-only id read as an integer (``007`` is 7); anything else gives NULL."""
    c = _c(col)
    return F.when(is_digits(c), c.try_cast("bigint"))


def is_uuid(col) -> Column:
    return F.coalesce(_c(col).rlike(UUID_PATTERN), F.lit(False))


def session_key(col) -> Column:
    """Session ids compare case-insensitively; the canonical form is lower case."""
    return F.lower(_c(col))


def normalize_gender(col, male: str = "Man", fallback: str = "female") -> Column:
    """``Man`` becomes ``male``; every other text, NULL included, becomes ``fallback``.

    Mapping unknown guesses to one gender biases counts; ``fallback`` makes the
    choice explicit.
    """
    return F.when(_c(col) == F.lit(male), F.lit("male")).otherwise(F.lit(fallback))


def round_age(col) -> Column:
    """Half-to-even rounding to a whole age: 30.5 gives 30, 31.5 gives 32."""
    return F.bround(_c(col), 0).cast("int")


def count_or_zero(col) -> Column:
    """A count that is NULL or negative (unresolved) becomes 0."""
    c = _c(col)
    return F.coalesce(F.when(c >= 0, c), F.lit(0)).cast("bigint")


def as_uuid(col, strict: bool = False) -> Column:
    """A session id in canonical (lower-case) form; malformed ids give NULL, or fail the job when ``strict``."""
    c = _c(col)
    bad = c.isNotNull() & ~is_uuid(c)
    if strict:
        return F.when(bad, F.raise_error(F.concat(F.lit("malformed session id: "), c))).otherwise(F.lower(c))
    return F.when(is_uuid(c), F.lower(c))


def cast_strict(col, to: str) -> Column:
    """Casts text to ``to``; text that does not convert fails the job instead of becoming NULL."""
    c = _c(col)
    out = c.try_cast(to)
    return F.when(c.isNotNull() & out.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot cast to {to}: "), c.cast("string")))).otherwise(out)
