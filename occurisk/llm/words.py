"""The word as every operator here counts it: a run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def word_list(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of `text` are among `chars`."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, UPPER, LOWER)


def without(df, *names: str):
    """`df` without its columns of these names, compared as Spark does, so
    that an operator can add its own."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken])


def set_aside(df, *names: str):
    """`df` with its own columns of these names, compared as Spark does, under
    other names, and a function that selects the original columns again."""
    taken, columns = {n.lower() for n in names}, df.columns
    other = {c: f"_own{i}" if c.lower() in taken else c for i, c in enumerate(columns)}
    quoted = lambda c: F.col(f"`{c.replace('`', '``')}`")
    return df.select([quoted(c).alias(other[c]) for c in columns]), lambda out: out.select([quoted(other[c]).alias(c) for c in columns])
