"""Text helpers: header trimming, white-space trimming and the 512-unit cut."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pageledger.config import MAX_VALUE_UNITS

# White space removed by a JavaScript-style trim(): ASCII white space, line
# terminators and the Unicode space separators.
WHITESPACE = "".join(
    map(chr, [*range(0x09, 0x0E), 0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF])
)


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it.

    Written out in an expression, a value is computed at each place that reads it.
    """
    return F.transform(F.array(value), lambda once: use(once))[0]


def trim_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike ``trim``)."""
    return F.btrim(col, F.lit(WHITESPACE))


def trim_header(col: Column) -> Column:
    """Remove the spaces and tabs an HTTP header value may carry at either end."""
    return F.btrim(col, F.lit(" \t"))


def null_if_empty(col: Column) -> Column:
    return F.when(col != "", col)


# Character that stands for half of a surrogate pair cut by the 512-unit limit.
REPLACEMENT_CHARACTER = chr(0xFFFD)


def clamp_units(col: Column, units: int = MAX_VALUE_UNITS) -> Column:
    """Cut text to at most ``units`` UTF-16 code units.

    Spark lengths count code points, so the cut goes through UTF-16 bytes. A
    surrogate pair split by the cut leaves its first half, which becomes
    U+FFFD. Text of at most units/2 code points can never exceed the bound
    and is passed through.
    """
    return computed_once(col, lambda text: _clamped(text, units))


def _clamped(col: Column, units: int) -> Column:
    raw = F.substring(F.encode(col, "UTF-16BE"), 1, 2 * units)
    last_unit_high = F.hex(F.substring(raw, 2 * units - 1, 1)).rlike("^D[89AB]$")
    cut = F.when(
        last_unit_high,
        F.concat(F.decode(F.substring(raw, 1, 2 * units - 2), "UTF-16BE"), F.lit(REPLACEMENT_CHARACTER)),
    ).otherwise(F.decode(raw, "UTF-16BE"))
    return F.when(F.length(col) <= units // 2, col).otherwise(cut)


def clamp_text(value: str, units: int = MAX_VALUE_UNITS) -> str:
    """Python twin of :func:`clamp_units` for filter literals."""
    raw = value.encode("utf-16-be", "surrogatepass")
    if len(raw) <= 2 * units:
        return value
    return raw[: 2 * units].decode("utf-16-be", "replace")
