"""Column expressions over text: trimming, imputation, domain lookup and the
Unicode-aware stripping and splitting used on advice texts."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from occurisk import schema as S

# White space as advice parsing understands it: Unicode White_Space plus the
# information separators U+001C to U+001F. `(?U)` makes Java's \s Unicode-aware.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"
# The same characters one by one, as trimming is many times faster than a pattern.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# Line breaks: CR LF, then any single LF, CR, VT, FF, FS, GS, RS, NEL, LS, PS.
LINE_BREAK_PATTERN = r"\r\n|[\n\r\x{0B}\x{0C}\x{1C}\x{1D}\x{1E}\x{85}\x{2028}\x{2029}]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(col_of(c))


def blank_to_default(c: str | Column, fill: str = S.UNKNOWN_TOOL) -> Column:
    """Trim spaces, and replace NULL or empty text with `fill`."""
    trimmed = trim_spaces(c)
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(fill)).otherwise(trimmed)


def domain_of(role: str | Column, mapping: dict[str, tuple[str, ...]] | None = None,
              default: str = S.DEFAULT_DOMAIN) -> Column:
    """Business domain of a role title, by exact match of the lower-cased
    space-trimmed title; anything unmatched, NULL included, gets `default`."""
    mapping = S.DOMAIN_ROLES if mapping is None else mapping
    pairs = list(chain.from_iterable(
        (F.lit(role_name), F.lit(domain))
        for domain, roles in mapping.items() for role_name in roles))
    lookup = F.create_map(*pairs)
    key = F.lower(trim_spaces(role))
    return F.when(key.isNull(), F.lit(default)).otherwise(
        F.coalesce(F.try_element_at(lookup, key), F.lit(default)))


def unicode_strip(c: str | Column) -> Column:
    """Strip Unicode white space (and U+001C..U+001F) from both ends."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    parts = F.split(unicode_strip(c), rf"(?U){WS_CLASS}+")
    return F.size(F.filter(parts, lambda w: w != ""))


def role_key(c: str | Column) -> Column:
    """A role title for comparing: lower-cased, without leading characters
    other than letters and digits, and without trailing white space."""
    return F.rtrim(F.regexp_replace(F.lower(col_of(c)), r"(?U)^[^\p{L}\p{Nd}]+", ""), F.lit(WHITE_SPACE))
