"""Quality rules with thresholds that adapt to each language and source.

Every document is measured inside its own row, without a shuffle. Each measure
gets one quantile sketch per language and source; sketches merge, so a task
sends one row per group however many documents it read. The quartiles of a small
group are drawn towards those of its language, less so the larger it is. A document is
rejected when a measure lies beyond its group's upper fence, that is far above
the group's own middle half. A group of uniform documents therefore loses none.

Odd rows: a NULL text has no words and fails the base rules. NULL languages and
sources form groups of their own. Repeated rows get equal verdicts. `judge`
replaces columns named as the added ones; `keep_good` returns all columns
unchanged. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from occurisk.llm.membership import without_keys
from occurisk.llm.words import SPACES, UPPER, WORD, count_chars, set_aside, text_or_empty, without, word_list
from occurisk.session import saved

SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?\"'()[]{}-_/\\=+~^`@"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Measure: the least spread that a group is taken to have.
MEASURES = {"symbol_share": 0.02, "punctuation_share": 0.03, "capital_share": 0.05,
            "dup_text_share": 0.05, "repeat_share": 0.10, "word_length": 1.0}


def _repeat_words(positions: Column) -> Column:
    """Words covered by three-word windows that start at these sorted positions."""
    gaps = F.transform(positions, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(positions, i + 1) - p, F.lit(3))))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def measure(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """`docs` with its counts and measures, all from the row's own text. A text
    of fewer than `least_words` fails the base rules.

    Windows are compared by 64-bit hashes, sorted within the row."""
    added = [*COUNTS, *MEASURES, "base_failed"]
    text, words, windows = text_or_empty(F.col("text")), F.col("_words"), F.col("_windows")
    window = F.transform(F.slice(words, F.lit(3), F.size(words)), lambda w, i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), w).alias("hash"), i.alias("at")))
    again = F.filter(windows, lambda x, i: (F.get(windows, i - 1)["hash"] == x["hash"])
                     | (F.get(windows, i + 1)["hash"] == x["hash"]))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    inked = lambda some: F.length(F.translate(F.array_join(some, ""), SPACES, ""))
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    return (
        without(docs, *added, "_words", "_windows", "_lines", "_at")
        .withColumn("_words", word_list(F.col("text")))
        .withColumn("_windows", F.sort_array(window))
        .withColumn("_at", F.sort_array(F.transform(again, lambda x: x["at"])))
        .withColumn("_lines", lines)
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
            "n_symbols": count_chars(text, SYMBOLS),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _repeat_words(F.col("_at")),
            "dup_text_share": inked(F.col("_lines")) - inked(F.array_distinct("_lines")),
            "punctuation_share": count_chars(text, PUNCTUATION),
            "capital_share": count_chars(text, UPPER),
        })
        .withColumns({
            "symbol_share": share("n_symbols", "word_chars"),
            "punctuation_share": share("punctuation_share", "word_chars"),
            "capital_share": share("capital_share", "word_chars"),
            "dup_text_share": share("dup_text_share", "word_chars"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "word_length": share("word_chars", "n_words"),
            "base_failed": (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        })
        .drop("_words", "_windows", "_lines", "_at")
    )


def thresholds(measured: DataFrame, fence: float = 3.0, trust_docs: int = 100) -> DataFrame:
    """(group_lang, group_source, max_<measure>...) of every language and
    source: the third quartile plus `fence` times the spread between the
    quartiles. With `trust_docs` documents a group's own quartiles and those of
    its language weigh the same. Documents that fail the base rules don't count."""
    sketches = [F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    merged = [F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES]
    groups = saved(
        measured.filter(~F.col("base_failed")).groupBy("lang", "source").agg(F.count("*").alias("docs"), *sketches),
        "quality-sketches")
    of_lang = groups.groupBy(F.col("lang").alias("all_lang")).agg(*merged)
    own = F.col("docs") / (F.col("docs") + trust_docs)

    def limit(name: str, least: float) -> Column:
        at = lambda sketch, q: F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q))
        low, high = (own * at(name, q) + (1 - own) * at(f"all_{name}", q) for q in (0.25, 0.75))
        return (high + fence * F.greatest(high - low, F.lit(least))).alias(f"max_{name}")

    return groups.join(of_lang, F.col("lang").eqNullSafe(F.col("all_lang"))).select(
        F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
        *[limit(m, least) for m, least in MEASURES.items()])


def judge(docs: DataFrame, fence: float = 3.0, trust_docs: int = 100, least_words: int = 50) -> DataFrame:
    """(doc_id, counts, measures, base_failed, kept) of every document, with
    the columns of `docs` but its text.

    The measured rows are saved once: the thresholds and the verdicts both
    read them."""
    measured = saved(measure(without(docs, "kept"), least_words).drop("text"), "quality-measures")
    limits = saved(thresholds(measured, fence, trust_docs), "quality-thresholds")
    beyond = F.lit(False)
    for m in MEASURES:
        beyond = beyond | F.coalesce(F.col(m) > F.col(f"max_{m}"), F.lit(False))
    same = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    return (
        measured.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & ~beyond)
        .drop("group_lang", "group_source", *[f"max_{m}" for m in MEASURES])
    )


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that pass, with their columns.

    Rejected rows are found again by a hash of the whole row's id, group and
    text, so NULL or repeated ids do no harm."""
    docs, original = set_aside(docs, "_row")
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "lang", "source", "text"))
    judged = judge(keyed.select("_row", "lang", "source", "text"), **options)
    rejected = judged.filter(~F.col("kept")).select("_row").distinct()
    return original(without_keys(keyed, saved(rejected, "quality-rejected"), "_row"))
