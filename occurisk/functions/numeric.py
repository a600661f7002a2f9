"""Column expressions over numbers: strict parsing of landed text, scaling,
banding, truncation and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.functions.text import col_of

# Characters a plain decimal number may hold (digits, point, sign, exponent
# mark) plus the white space allowed around it. Casting does the rest.
SPACES = " \t\n\r\x0b\x0c"
NUMBER_CHARS = "0123456789.+-eE" + SPACES

INT_MIN = -2147483648.0
INT_MAX = 2147483647.0


def parse_double(c: str | Column) -> Column:
    """Parse landed text to double. Accepts sign, decimals and exponent form
    with white space around, and 'NaN' in any case; a number beyond the range
    of doubles is infinite, and so out of every range; everything else (empty,
    'n/a', '0,5', '$72000', '64k', '0.5d', 'Infinity', ...) gives NULL,
    never an error, whatever the ANSI setting.

    A character check (`translate`, no regex) keeps out forms that the
    double cast would accept beyond plain decimals (type suffixes, hex
    floats, infinities); `try_cast` then validates the structure. Only other
    texts are compared with 'NaN', as that takes as long as all the rest."""
    text = col_of(c).cast("string")
    plain = F.translate(text, NUMBER_CHARS, "") == F.lit("")
    is_nan = F.lower(F.btrim(text, F.lit(SPACES))) == F.lit("nan")
    return (
        F.when(plain, text.try_cast("double"))
        .when(is_nan, F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def to_pct(c: str | Column, digits: int = 2) -> Column:
    """Score in 0..1 to a percentage, rounded half away from zero."""
    return F.round(col_of(c) * 100.0, digits)


def band(score: str | Column, low_max: float = S.LOW_MAX, medium_max: float = S.MEDIUM_MAX,
         labels: tuple[str, str, str] = S.RISK_LEVELS) -> Column:
    """Risk band from the unrounded score times 100; bounds are inclusive."""
    x = col_of(score) * 100.0
    return (
        F.when(x <= low_max, F.lit(labels[0]))
        .when(x <= medium_max, F.lit(labels[1]))
        .when(x.isNotNull(), F.lit(labels[2]))
    )


def mean_pct(*scores: str | Column, digits: int = 2) -> Column:
    """Mean of scores each scaled by 100, rounded once at the end."""
    total = None
    for s in scores:
        term = col_of(s) * 100.0
        total = term if total is None else total + term
    return F.round(total / float(len(scores)), digits)


def truncate_int(c: str | Column) -> Column:
    """Truncate toward zero to a 32-bit int; NaN, NULL and values whose
    truncation falls outside the int range give NULL."""
    x = col_of(c)
    fits = (x > INT_MIN - 1.0) & (x < INT_MAX + 1.0) & ~F.isnan(x)
    return F.when(fits, x.cast("int"))


def floor_at(c: str | Column, floor: float = 0.0) -> Column:
    """Raise values below `floor` to it; NULL stays NULL and NaN stays NaN."""
    x = col_of(c)
    return F.when(x < floor, F.lit(float(floor))).otherwise(x)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so means skip it as missing."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def pct_label(c: str | Column, suffix: str = "%") -> Column:
    """One decimal, halves to even, e.g. '74.4%'. NULL stays NULL."""
    x = F.rint(col_of(c) * 10.0) / 10.0
    return F.when(x.isNotNull(), F.concat(F.format_string("%.1f", x), F.lit(suffix)))


def whole_label(c: str | Column, suffix: str = " h") -> Column:
    """Whole number, halves to even, e.g. '212 h'. NULL stays NULL."""
    x = F.rint(col_of(c))
    return F.when(x.isNotNull(), F.concat(x.cast("long").cast("string"), F.lit(suffix)))


def number_text(c: str | Column) -> Column:
    """Shortest decimal text that reads back as the same double, with at
    least one fractional digit (74.4, 70.0); NULL gives ''."""
    return F.coalesce(col_of(c).cast("double").cast("string"), F.lit(""))
