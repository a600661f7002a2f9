import gzip
import hashlib
import os

import numpy as np

from occurisk.llm import quotes, vector_search, warc
from occurisk.session import work_dir


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-4, 5, 6).tolist()) for i in range(700)] + [(900, None), (None, [1] * 6), (901, [1, 2]), (0, [-99] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.search(vectors, vectors.filter("vec_id % 50 = 0"), k=5, shard_rows=150, block_queries=4)
    usable = [r for r in rows if r[0] is not None and r[1] and len(r[1]) == 6]
    kept = {i: max(v for j, v in usable if j == i) for i, _ in usable}
    want = set()
    for query in (i for i in kept if i % 50 == 0):
        scores = sorted((-int(np.dot(kept[query], v)), i) for i, v in kept.items() if i != query)
        want |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found.collect()} == want
    assert vector_search.search(vectors.limit(0), vectors.limit(0)).count() == 0


def test_unusable_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [r.vec_id for r in vectors.filter(vector_search.usable(vectors.embedding)).collect()] == [1]


def pages(spark):
    rows = [(i, f"http://a.org/{i} ä", chr(97 + i % 26) * (900 + i)) for i in range(60)]
    rows += [(100, None, None), (101, "http://b.org", ""), (None, "http://c.org", "x" * 2000), (102, "http://d.org", "x" * 2000),
             (103, "http://d.org", "x" * 2000), (104, "http://e.org", "é\r\n\r\n" * 30000), (105, "http://e.org", "short"), (106, "http://e.org", "short")]
    return spark.createDataFrame(rows, "page_id long, url string, html string"), rows


def test_archives_round_trip(spark):
    table, rows = pages(spark)
    folder = work_dir(spark, "archive-test")
    manifest = warc.write(table, folder, shard_bytes=20_000, file_bytes=3000)
    assert manifest.count() > 3
    found = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in warc.read(spark, folder).collect()), key=str)
    want = []
    for i, _, html in rows:
        payload = (html or "").encode()
        copy = len(payload) >= 1000 and html == "x" * 2000 and i != 103
        want.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if copy else "response", 103 if copy else None,
                     None if copy else bytearray(payload)))
    assert found == sorted(want, key=str)


def test_a_repeated_run_writes_the_same_bytes(spark):
    table, _ = pages(spark)
    one, two = ({tuple(r) for r in warc.write(df, work_dir(spark, "archive-test"), shard_bytes=20_000).collect()}
                for df in (table, table.repartition(5)))
    assert one == two
    assert warc.write(table.limit(0), work_dir(spark, "archive-test")).count() == 0


def test_pages_that_share_an_id_are_dealt_to_several_shards(spark):
    rows = [(i % 2 or None, f"http://a.org/{i}", str(i) * 300) for i in range(400)]
    manifest = warc.write(spark.createDataFrame(rows, "page_id long, url string, html string"), work_dir(spark, "archive-test"), shard_bytes=40_000)
    sizes = [r.records for r in manifest.collect()]
    assert sum(sizes) == 400 and len(sizes) > 5 and max(sizes) < 150


def test_shards_follow_the_order_of_ids_and_hashes():
    shards = warc.Shards(np.array([3, 5, 5, 9]), np.array([0, -2, 4, 7]))
    rows = [(2, 9), (3, -1), (3, 0), (5, -3), (5, -2), (5, 3), (5, 4), (6, 0), (9, 6), (9, 7), (10, 0)]
    assert shards.of(*np.array(rows).T).tolist() == [0, 0, 1, 1, 2, 2, 3, 3, 3, 4, 4]


def test_record_headers():
    data = warc.record(7, "http://a.org/x y", b"<p>", hashlib.sha1(b"<p>").hexdigest(), None, False)
    head, block = next(warc.members(__import__("io").BytesIO(gzip.compress(data))))
    assert head["warc-target-uri"] == "http://a.org/x%20y" and head["content-length"] == str(len(block)) and block.endswith(b"\r\n\r\n<p>")


# The messages below are made up for these tests.
MAIL = [
    (1, "Shall we meet on Tuesday?\nThe room is free."),
    (2, "On Monday A wrote:\n> Shall we  meet on Tuesday?\n> The room is free.\nTuesday suits me."),
    (3, "> > Shall we meet on Tuesday?\n> Tuesday suits me.\n\nMe too."),
    (4, "> The room is free.\nIt was taken just now."),
    (5, None),
    (6, "> A line that nobody wrote.\nWhat?"),
    (None, "lost"),
]


def test_replies_are_linked_and_unquoted(spark):
    found = quotes.conversations(spark.createDataFrame(MAIL, "message_id long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.depth, r.reply_to, r.text) for r in found} == {
        1: (1, 0, None, "Shall we meet on Tuesday?\nThe room is free."), 2: (1, 1, 1, "Tuesday suits me."), 3: (1, 2, 2, "Me too."),
        4: (1, 1, 1, "It was taken just now."), 5: (5, 0, None, ""), 6: (6, 0, None, "What?")}


def test_nested_levels_have_their_own_source(spark):
    links = quotes.link(spark.createDataFrame(MAIL, "message_id long, text string")).filter("message_id = 3").collect()
    assert {(r.level, r.source_id) for r in links} == {(1, 2), (2, 1)}


def replies(spark, rows):
    found = quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    return {r.message_id: r.reply_to for r in found}


def test_a_repeated_answer_is_quoted_from_its_latest_writer(spark):
    # Made up for this test.
    rows = [(1, "Lunch?"), (2, "> Lunch?\nOK"), (3, "> OK\nDinner?"), (4, "> Dinner?\nOK"), (5, "> OK\nSee you.")]
    assert replies(spark, rows) == {1: None, 2: 1, 3: 2, 4: 3, 5: 4}


def test_a_source_counts_with_lines_that_others_repeat_later(spark):
    # Made up for this test.
    rows = [(1, "Hi\nThe meeting is moved to the large room."), (2, "The meeting is moved to the large room."),
            (3, "> Hi\n> The meeting is moved to the large room.\nThanks")]
    assert replies(spark, rows) == {1: None, 2: None, 3: 1}


def test_passages_are_found_when_wrapped_anew_or_repeated_line_by_line(spark):
    # Made up for this test.
    rows = [(1, "The meeting is moved to the large room."), (2, "> The meeting is moved\n> to the large room.\nFine."),
            (3, "OK\n\nThanks"), (4, "OK"), (5, "Thanks"), (6, "> OK\n>\n> Thanks\nBye")]
    assert replies(spark, rows) == {1: None, 2: 1, 3: None, 4: None, 5: None, 6: 3}


def test_a_line_that_all_messages_share_is_traced_across_ranges(spark):
    rows = [(i, "> same\nsame" if i % 3 else "same") for i in range(3000)]
    lines = quotes.hashed_lines(spark.createDataFrame(rows, "message_id long, text string").repartition(4), [])
    ranges = lines.withColumn("span", (lines.message_id / 100).cast("int"))
    assert {(r.message_id, r.source_id, r.uses) for r in quotes.trace(ranges, []).collect()} == {(i, i - 1, 3000) for i in range(3000) if i % 3}


def test_messages_without_a_list_are_kept_and_linked(spark):
    # Made up for this test.
    rows = [(box, *r) for box in (None, "a") for r in [(1, "Hi\nIs the room free?"), (2, "Is the room free?"), (3, "> Hi\n> Is the room free?\nYes")]]
    found = quotes.conversations(spark.createDataFrame(rows, "list string, message_id long, text string"), within=["list"]).collect()
    assert sorted((r.list or "", r.message_id, r.conversation_id, r.depth, r.reply_to) for r in found) == [
        (box, *r) for box in ("", "a") for r in [(1, 1, 0, None), (2, 2, 0, None), (3, 1, 1, 1)]]


def test_a_digest_of_many_messages(spark):
    # Made up for this test: message 50 quotes a line of each earlier one, and two of message 7, which 9 repeats.
    rows = [(i, f"Point number {i}\nI agree" if i in (7, 9) else f"Point number {i}") for i in range(50)]
    rows.append((50, "\n".join([f"> Point number {i}" for i in range(50)] + ["> I agree"])))
    found = quotes.link(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [(r.message_id, r.level, r.source_id, r.lines) for r in found] == [(50, 1, 9, 2)]


def test_long_thread_and_empty_table(spark):
    rows = [(i, f"> line {i - 1}\nline {i}") for i in range(100)]
    found = quotes.conversations(spark.createDataFrame(rows, "message_id long, text string"))
    assert {(r.message_id, r.conversation_id, r.depth) for r in found.collect()} == {(i, 0, i) for i in range(100)}
    assert quotes.conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0
