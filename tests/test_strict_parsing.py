"""Texts that almost are JSON or numbers. All of them are made up for these tests."""

import math
import os

import pytest
from pyspark.sql import functions as F

from occurisk.functions import jsontext, numeric
from occurisk.operators import replies
from occurisk.sources import advice_json

GOOD = '{"type": "message", "content": [{"type": "text", "text": "caf\\u00e9"}]}'
BODIES = [
    (GOOD, "caf\u00e9"),
    (" " + GOOD + "\n", "caf\u00e9"),
    ('{"content": [{"text": "first"}, {"text": "second"}]}', "first"),
    ('{"content": [{"text": "first"}, 7]}', "first"),
    (GOOD + " and more", None),
    (GOOD + "," + GOOD, None),
    ("{'content': [{'text': 'single'}]}", None),
    ('{"content": [{"text": 5}]}', None),
    ('{"content": [{"text": null}]}', None),
    ('{"content": []}', None),
    ('{"content": "err"}', None),
    ("[]", None),
    (GOOD[:-5], None),
    (GOOD + "]", None),
    (GOOD + "] junk", None),
    (GOOD + ', {"_digest": "0"}] junk', None),
    ('{"id": 1, "id": 2, "content": [{"text": "a", "text": "last"}]}', "last"),
    ('{"content": [7, {"text": "second"}]}', None),
    ('{"content": [{"text": "x"}], "n": NaN}', None),
    ('"only text"', None),
    ("", None),
    (None, None),
]


def test_response_text(spark):
    rows = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(BODIES)], "id int, body string")
    found = {r.id: r.text for r in replies.extract_response_text(rows).collect()}
    assert found == {i: text for i, (_, text) in enumerate(BODIES)}


def test_reply_health_tells_bad_bodies_apart(spark):
    codes = [(200, GOOD), (200, GOOD + "] x"), (200, "7"), (200, '{"a": 1, "a": 2}'), (200, "[]"), (200, '{"content": "err"}'), (200, '{"content": []}'), (200, GOOD + "x"), (200, ""), (529, '{"type": "error"}'), (None, None)]
    rows = [(i, 1, None, code, body) for i, (code, body) in enumerate(codes)]
    row = replies.reply_health(spark.createDataFrame(rows, "reply_id int, run_id int, group_key string, status_code int, body string")).first()
    assert (row.attempts, row.with_text, row.http_errors, row.timeouts, row.invalid_json, row.empty_content) == (11, 1, 1, 1, 3, 1)
    assert (row.groups, row.groups_without_text) == (1, 0)


def test_advice_files_are_judged_whole(spark, tmp_dir):
    files = {"a.json": '{"recommendations": "keep"}', "c.json": '{"recommendations": "x"} junk', "d.json": '{\n "other": 1\n}', "e.json": '{"recommendations": null}',
             "f.json": "", "g h/é+%20.json": '{"recommendations": "a", "recommendations": "b"}', "i.json": '{"recommendations": "x"}]'}
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(tmp_dir, name)), exist_ok=True)
        with open(os.path.join(tmp_dir, name), "w") as file:
            file.write(text)
    found = {r.path: r.recommendations for r in advice_json.read_advice_docs(spark, tmp_dir).collect()}
    assert found == {"a.json": "keep", "c.json": None, "d.json": "", "e.json": "", "f.json": None, "g h/é+%20.json": "b", "i.json": None}


def test_bodies_are_parsed_once(spark):
    rows = spark.createDataFrame([(1, 1, None, None, GOOD)], "reply_id int, run_id int, group_key string, requested_at timestamp, body string")
    plan = replies.store_advice(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array<struct<content") + plan.count("from_json(ArrayType(StructType(StructField(content") == 1


@pytest.mark.parametrize("text,value", [("\tNaN\n", math.nan), (" nan ", math.nan), ("n an", None), ("1e400", math.inf), ("\t0.5\n", 0.5), ("0,5", None)])
def test_numbers(spark, text, value):
    found = spark.createDataFrame([(text,)], "x string").select(numeric.parse_double("x")).first()[0]
    assert found == value or math.isnan(found) and math.isnan(value)


def test_plain_numbers_are_not_compared_with_nan(spark):
    plan = spark.range(1).select(numeric.parse_double(F.col("id").cast("string")))._jdf.queryExecution().analyzed().toString()
    assert plan.index("translate") < plan.index("lower")
