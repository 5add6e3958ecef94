"""Strict text-to-type conversions for landed feeds.

Raw feeds carry every business value as text. These helpers turn that text into typed
columns without ever failing a job: text that does not match the expected shape becomes
NULL. Every helper is a native Spark expression, so it stays inside whole-stage codegen and
works the same whether ANSI mode is on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, ASCII digits, optional surrounding spaces. Patterns end in \z, as
# $ would also allow a final line break.
INT_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Double text: decimal or exponent notation with optional sign and spaces, or NaN.
DOUBLE_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
NAN_TEXT = r"^ *[+-]?(?i:nan) *\z"
# Calendar date text: yyyy-mm-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# ISO date-time text: T or space separator, optional seconds and fraction, optional offset.
TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)
OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int_strict(c: str | Column) -> Column:
    """32-bit integer from integer text; anything else (3.7, 1e2, n/a, other scripts) is NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), F.trim(c).try_cast("int"))


def to_double_strict(c: str | Column) -> Column:
    """Double from decimal or exponent text, or NaN; anything else ('0,35', 'n/a', '') is NULL."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_TEXT), F.trim(c).try_cast("double")).when(
        c.rlike(NAN_TEXT), F.lit(float("nan"))
    )


def to_date_strict(c: str | Column) -> Column:
    """Date from yyyy-mm-dd text naming a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def to_utc_timestamp_strict(c: str | Column) -> Column:
    """Instant from ISO date-time text; text without an offset is read as UTC.

    The offset is made explicit before parsing, so the result does not depend on the
    session time zone.
    """
    c = _col(c)
    with_zone = F.when(c.rlike(OFFSET_SUFFIX), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(TIMESTAMP_TEXT), F.try_to_timestamp(with_zone))


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(c: str | Column) -> Column:
    """True when the whole text is one JSON value; NULL text is not valid.

    Repeated object keys are fine, as for ordinary JSON readers. The text is read as the first
    element of an array that ends in a hash of the text, so that anything after the value
    breaks the array.
    """
    c = _col(c)
    end = F.xxhash64(c).cast("string")
    wrapped = F.from_json(F.concat(F.lit("["), c, F.lit(',"'), end, F.lit('"]')), "array<string>", _STRICT_JSON)
    return F.coalesce((F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == end), F.lit(False))
