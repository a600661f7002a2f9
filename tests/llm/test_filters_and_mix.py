import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from occurisk.llm import membership, mixing, quality, url_filter

TEXTS = [None, "", "one two one two one two", "a b c\na b c\n\nx #*$ y", "é  ü\tß", "w " * 30000, "Les.\nLes.\n \n \nLes.", "a b c d a b c"]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    times, seen, covered, again = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(covered)


def test_counts_equal_brute_force(documents):
    measured = quality.measure(documents(list(enumerate(TEXTS)))).collect()
    assert {r.doc_id: tuple(r[c] for c in quality.COUNTS) for r in measured} == {i: counted(t) for i, t in enumerate(TEXTS)}


def test_outliers_of_a_group_go_and_clean_texts_stay(documents):
    clean = [(i, " ".join(f"word{i}x{j}" for j in range(60)), "en", "a") for i in range(150)]
    symbols = [(900, " ".join(f"w{j}###" for j in range(60)), "en", "a"), (901, None, "en", None), (None, clean[0][1], None, "a")]
    docs = documents(clean + symbols + clean[:1]).withColumn("kept", F.lit("own"))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted([*(str(i) for i in range(150)), "0", "None"])
    assert quality.judge(documents([])).count() == 0


def water_filled(sizes, weights, share, most):
    """Targets by dealing the rest again and again, as the rule is told."""
    targets, capped = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = [s for s in sizes if s not in capped]
        targets = {s: most * sizes[s] if s in capped else left * weights[s] / sum(weights[x] for x in free) for s in sizes}
        above = {s for s in free if targets[s] > most * sizes[s] + 1e-9}
        if not above:
            return targets
        capped |= above


def test_targets_reshare_what_small_sources_cannot_use(spark):
    sizes = {"a": 10, "b": 1000, "c": 20, "d": 500, None: 70}
    rows = [(s, n // 2) for s, n in sizes.items()] * 2 + [("e", 0)]
    found = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [3, 1, 2, 3, 1, 2]))
    assert found == pytest.approx(water_filled({**sizes, "e": 0}, weights, 1.5, 2.0))


def test_mix_meets_its_targets_and_repeats_itself(documents):
    docs = documents([(i, "w " * (1 + i % 7), "en", "abc"[i % 3 and (i % 2) + 1]) for i in range(6000)] + [(None, None, None, None)])
    docs = docs.withColumn("target", F.lit("own"))
    plan = mixing.repetitions(docs)
    for row in plan.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target")).collect():
        assert row.taken == pytest.approx(row.target, rel=0.05)
    assert plan.agg(F.max("copies")).first()[0] <= 2
    assert mixing.mix(docs).count() == plan.agg(F.sum("copies")).first()[0] == mixing.mix(docs).count()
    assert mixing.mix(documents([])).count() == 0


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("bad.org", "/", "block")]


def test_longest_rule_wins(spark):
    urls = ["http://WWW.Example.com/en/1?x", "https://m.example.com/en/2#y", "http://example.com/de/", "http://notexample.com/en/", None, "no host",
            "http://example.com"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()}
    assert found == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 1: ("m.example.com", "/en/2", "example.com/en/", "block"),
        2: ("example.com", "/de/", "com/", "allow"), 3: ("notexample.com", "/en/", "com/", "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("example.com", "", None, "allow")}
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = lambda host: f'<a href="https://{host}/x">x</a>'
    rows = [(i, f"http://bad.org/{i}", "") for i in range(20)]
    rows += [(100, "http://farm.net/a", link("bad.org") * 9), (101, "http://news.net/a", link("shop.com")), (102, "http://shop.com/a", None)]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()}
    assert found[100].rule is None and found[100].verdict == "block" and found[100].distrust > 0.5
    assert found[101].verdict == "allow" and found[101].distrust == 0


def test_bitmap_joins_equal_plain_joins(spark):
    rows = spark.range(3000).selectExpr("if(id = 5, null, id) as key", "id as value")
    keys = spark.range(0, 3000, 7).selectExpr("id as key")
    assert membership.with_keys(rows, keys, "key").count() == rows.join(keys, "key").count()
    assert membership.without_keys(rows, keys, "key").count() == rows.join(keys, "key", "left_anti").count()
