"""Text helpers shared by the rules, prompts, retrieval and event operators.

All helpers build native Spark expressions. Where a rule was first written against a
scripting language's string semantics (stripping, rounding, number extraction), the helper
reproduces that behaviour exactly, so a value is judged the same way everywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as a general-purpose string strip sees it: the Unicode White_Space property
# plus the four ASCII separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"

# First unsigned integer or decimal number in a text, ASCII digits only.
FIRST_NUMBER = r"[0-9]+(\.[0-9]+)?"

# A word: a maximal run of Unicode letters or decimal digits.
WORD = r"[\p{L}\p{Nd}]+"

COMMENT_MAX_CHARS = 2000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.regexp_replace(_col(c), _STRIP, "")


def ustrip_or_empty(c: str | Column) -> Column:
    """Stripped text, with NULL read as the empty string."""
    return ustrip(F.coalesce(_col(c), F.lit("")))


def nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)


def sanitize_comment(c: str | Column, max_chars: int = COMMENT_MAX_CHARS) -> Column:
    """Drop NUL, turn each CR and each LF into one space, keep the first max_chars code points."""
    cleaned = F.translate(F.regexp_replace(_col(c), "\u0000", ""), "\r\n", "  ")
    return F.substring(cleaned, 1, max_chars)


def first_number(c: str | Column) -> Column:
    """First run of ASCII digits, optionally with a decimal part, as a double; else NULL."""
    return F.regexp_substr(_col(c), F.lit(FIRST_NUMBER)).try_cast("double")


def round2_exact(x: str | Column) -> Column:
    """Round a double to two places from its exact binary value.

    This matches the correctly rounded result of a two-place decimal rendering (199/200 is
    0.99, not 1.0), which plain ``round`` and ``bround`` do not. Infinite and NaN inputs must be
    handled by the caller, because the rendering of infinity is not numeric.
    """
    return F.regexp_replace(F.format_number(_col(x), 2), ",", "").try_cast("double")


def words(c: str | Column) -> Column:
    """Lower-cased words of a text as an array; NULL text gives an empty array."""
    found = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(WORD), 0)
    return F.transform(found, lambda w: F.lower(w))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it any number of times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def term_counts(c: str | Column) -> Column:
    """Distinct words of a text with their counts, as an array of (term, tf) structs in word order.

    Equal words stand together once sorted, so each count is the distance between two starts.
    """

    def runs(ws: Column) -> Column:
        places = F.when(F.size(ws) > 0, F.sequence(F.lit(0), F.size(ws) - 1)).otherwise(F.array().cast("array<int>"))
        starts = F.filter(places, lambda i: (i == 0) | (F.get(ws, i) != F.get(ws, i - 1)))
        return let(starts, lambda found: F.transform(found, lambda at, k: F.struct(
            F.get(ws, at).alias("term"), (F.coalesce(F.get(found, k + 1), F.size(ws)) - at).cast("double").alias("tf")
        )))

    return let(F.array_sort(words(c)), runs)


def vector_norm(counts: str | Column) -> Column:
    """Euclidean length of a term-count array built by term_counts."""
    return F.sqrt(
        F.aggregate(_col(counts), F.lit(0.0), lambda acc, x: acc + x["tf"] * x["tf"])
    )


def python_float_text(x: str | Column) -> Column:
    """Render a double as a scripting language's shortest float text (4200.0, 78.52, 1e+16, inf).

    Spark's own text is the JVM's (``1.0E7``, ``Infinity``); its digits are rearranged into
    fixed notation for decimal exponents -4..15 and into ``d.ddde+XX`` outside that range.
    """
    x = _col(x)
    s = x.cast("string")
    sign = F.regexp_extract(s, r"^(-?)", 1)
    lead = F.regexp_extract(s, r"^-?([0-9])\.", 1)
    rest = F.regexp_replace(F.regexp_extract(s, r"\.([0-9]+)E", 1), "0+$", "")
    digits = F.concat(lead, rest)
    n = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    width = n + 1
    fixed_pos = F.concat(
        sign,
        F.substr(F.rpad(digits, width, F.lit("0")), F.lit(1), width),
        F.lit("."),
        F.coalesce(F.nullif(F.substr(digits, width + 1, F.lit(1000)), F.lit("")), F.lit("0")),
    )
    fixed_neg = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -n - 1), F.regexp_replace(digits, "0+$", ""))
    sci = F.concat(
        sign, lead, F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(F.lit("")),
        F.lit("e"), F.when(n < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(n).cast("string"), 2, "0"),
    )
    java_sci = s.contains("E")
    return (
        F.when(x.isNull(), F.lit("None"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(~java_sci, s)
        .when((n >= 0) & (n < 16), fixed_pos)
        .when((n < 0) & (n >= -4), fixed_neg)
        .otherwise(sci)
    )
