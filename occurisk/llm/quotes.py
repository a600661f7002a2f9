"""Link quoted passages to the messages they come from, and order replies.

A line's quote level is its number of leading `>`. Lines without one are the
message's own text. A passage is a line, a paragraph or a run of lines of one
level, normalised in case and white space and hashed, so paragraphs match even
if a mail program has wrapped them anew. Each hash is traced to the latest
earlier message that wrote it itself, by a running maximum within ranges of messages, so a line that
all messages share is still dealt to many tasks. Every message found this way is
then given all the quoted lines that it wrote, common lines with less weight,
and the one with the most is the message replied to; of equals, the latest.
Following these replies back gives each message's conversation and depth.

Odd rows: messages with NULL text have no lines and start a conversation of
their own. Rows without an id are left out, and of rows that share one the
greatest text counts. Messages with NULL in a `within` column share it with each
other. Quotes with no source stay unlinked. An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from occurisk.llm.words import SPACES, ascii_lower, text_or_empty
from occurisk.session import saved

MARKS = r"^((?:[ \t]?>)+)[ \t]?(.*)$"
ATTRIBUTION = r"(?i)^(on|am|le|el)\b.*(wrote|schrieb|écrit|escribió)\s*:\s*$"


def normalised(line: Column) -> Column:
    return ascii_lower(F.trim(F.regexp_replace(line, f"[{SPACES}]+", " ")))


def joined(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys`, where NULL equals NULL, and keep those of `left`."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(right, same, how).drop(*[f"_right_{k}" for k in keys])


def parse(messages: DataFrame, within: Sequence[str]) -> DataFrame:
    """`messages` with lines: an array of (level, line)."""
    marks = lambda line: F.regexp_extract(line, MARKS, 1)
    level = lambda line: F.length(marks(line)) - F.length(F.translate(marks(line), ">", ""))
    line = lambda x: F.struct(level(x).alias("level"), F.when(level(x) > 0, F.regexp_extract(x, MARKS, 2)).otherwise(x).alias("line"))
    return messages.select(*within, "message_id", F.transform(F.split(text_or_empty(F.col("text")), r"\r?\n"), line).alias("lines"))


def passages(lines: Column) -> Column:
    """(level, line) of each run of `lines` with one level and of each paragraph
    in it, if they have several lines."""
    start, end = "\x01", "\x02"
    marked = F.transform(lines, lambda x, i: F.concat(
        F.when(F.get(lines, i - 1)["level"] == x["level"], "").otherwise(F.concat(F.lit(start), x["level"].cast("string"), F.lit(end))),
        F.translate(x["line"], start + end, "  ")))
    runs = F.filter(F.split(F.array_join(marked, "\n"), start), lambda run: run.contains(end))
    passage = lambda run, text: F.struct(F.substring_index(run, end, 1).cast("int").alias("level"), F.btrim(text, F.lit(SPACES)).alias("line"))
    parts = lambda run: F.transform(F.split(F.substring_index(run, end, -1), r"\n[ \t]*\n"), lambda text: passage(run, text))
    whole = F.transform(runs, lambda run: passage(run, F.substring_index(run, end, -1)))
    return F.filter(F.array_distinct(F.concat(whole, F.flatten(F.transform(runs, parts)))), lambda x: x["line"].contains("\n"))


def hashed_lines(messages: DataFrame, within: Sequence[str]) -> DataFrame:
    """(within..., message_id, level, hash, span, size, times): the distinct
    lines and passages of each message. Spans number ranges of messages in order."""
    text = normalised(F.col("x.line"))
    ranges = messages.filter("message_id is not null").select(*within, "message_id", "text").repartitionByRange(*within, "message_id")
    place = [*within, "span"]
    lines = parse(ranges.withColumn("span", F.spark_partition_id()), place).select(
        *place, "message_id", F.explode(F.concat("lines", passages(F.col("lines")))).alias("x")).select(
        *place, "message_id", "x.level", F.xxhash64(text).alias("hash"), F.length(text).alias("size"))
    return saved(lines.filter("size > 0").groupBy(*within, "message_id", "level", "hash", "span").agg(F.first("size").alias("size"), F.count("*").alias("times")), "lines")


def trace(lines: DataFrame, within: Sequence[str]) -> DataFrame:
    """The quoted ones of `lines` with source_id, the latest earlier message
    that wrote the line itself, and uses, how often it was written in all.

    Each span of a line starts with a row that holds the latest writer of the
    spans before, so no task needs more than one span of a common line."""
    line, own = [*within, "hash"], F.col("level") == 0
    spans = lines.groupBy(*line, "span").agg(F.max(F.when(own, F.col("message_id"))).alias("writer"), F.sum(F.when(own, F.col("times"))).alias("uses"))
    all_spans = W.partitionBy(*line)
    before = all_spans.orderBy("span").rowsBetween(W.unboundedPreceding, -1)
    heads = spans.select(*line, "span", F.max("writer").over(before).alias("writer"), F.sum("uses").over(all_spans).alias("uses"))
    rows = lines.withColumn("writer", F.when(own, F.col("message_id"))).unionByName(heads, allowMissingColumns=True)
    # A message's quotes come before its own lines, as it cannot quote itself.
    so_far = W.partitionBy(*line, "span").orderBy(F.asc_nulls_first("message_id"), F.desc("level")).rowsBetween(W.unboundedPreceding, W.currentRow)
    return rows.select(*line, "message_id", "level", "size", F.max("uses").over(so_far).alias("uses"), F.max("writer").over(so_far).alias("source_id")).filter(
        "level > 0 and source_id is not null")


def link(messages: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """(within..., message_id, level, source_id, lines) for each quote level of
    a message: the earlier message that most of the level's lines come from, and
    how many of its lines, paragraphs and runs do.

    Ids grow with time. `within` names columns, such as a list or mailbox,
    that a message shares with those it quotes."""
    within = list(within)
    lines, quote = hashed_lines(messages, within), [*within, "message_id", "level"]
    wrote = saved(trace(lines, within), "quoted-lines").select(*quote, "source_id", "hash", "size", "uses")
    # A source wrote the lines traced to it, none of those traced to earlier messages, and maybe some
    # traced to later ones, if those were written more than once.
    again = F.when(F.col("uses") > 1, F.struct("hash", "size", "uses", F.col("source_id").alias("latest")))
    levels = wrote.groupBy(*quote).agg(F.collect_set("source_id").alias("sources"), F.collect_list(again).alias("repeated"))
    maybe = levels.filter(F.size("repeated") > 0).select(*quote, F.explode("sources").alias("source_id"), "repeated").select(
        *quote, "source_id", F.inline("repeated")).filter("source_id < latest").drop("latest")
    maybe = saved(maybe, "repeated-lines")
    if not maybe.isEmpty():
        written = lines.filter("level = 0").select(*within, F.col("message_id").alias("source_id"), "hash")
        wrote = wrote.unionByName(joined(maybe, written, [*within, "source_id", "hash"], "left_semi"))
    votes = wrote.groupBy(*quote, "source_id").agg(F.count("*").alias("lines"), F.sum(F.col("size") / F.col("uses")).alias("votes"))
    best = F.max_by(F.struct("source_id", "lines"), F.struct("votes", "source_id")).alias("best")
    return votes.groupBy(*quote).agg(best).select(*quote, "best.*")


def own_text(lines: Column) -> Column:
    """The lines a message adds itself, without attributions of quotes."""
    own = F.filter(lines, lambda x: (x["level"] == 0) & ~x["line"].rlike(ATTRIBUTION))
    return F.btrim(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), F.lit(SPACES))


def conversations(messages: DataFrame, within: Sequence[str] = (), max_doublings: int = 40) -> DataFrame:
    """(within..., conversation_id, depth, message_id, reply_to, text), sorted
    in reply order: the first message, its replies, theirs, and so on. `text`
    has no quotes.

    Each round doubles the distance that a message looks back, so a thread of
    a million replies takes twenty. Messages that have reached their thread's
    start take no part in further rounds."""
    within = list(within)
    messages = messages.filter("message_id is not null").groupBy(*within, "message_id").agg(F.max("text").alias("text"))
    messages = saved(messages, "messages")
    links = link(messages, within).groupBy(*within, "message_id").agg(F.min_by("source_id", "level").alias("reply_to"))
    replies = saved(joined(messages.select(*within, "message_id"), links, [*within, "message_id"], "left"), "replies")
    back = replies.select(*within, "message_id", F.coalesce("reply_to", "message_id").alias("root"),
                          F.col("reply_to").isNotNull().cast("long").alias("depth"), F.col("reply_to").isNotNull().alias("moving"))
    for _ in range(max_doublings):
        further = back.select(*within, F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("moving").alias("on"))
        moved = joined(back.filter("moving"), further, [*within, "root"]).select(
            *within, "message_id", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("on").alias("moving"))
        back = saved(back.filter("not moving").unionByName(moved), "threads")
        if back.filter("moving").isEmpty():
            break
    texts = parse(messages, within).select(*within, "message_id", own_text(F.col("lines")).alias("text"))
    order = [*within, "conversation_id", "depth", "message_id"]
    return (
        joined(joined(back.drop("moving"), replies, [*within, "message_id"]), texts, [*within, "message_id"]).withColumnRenamed("root", "conversation_id")
        .select(*order, "reply_to", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    )
