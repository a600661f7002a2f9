"""Requests beside replies and advice. All bodies and prompts are made up for these tests."""

import datetime as dt
import json

from occurisk.operators import quality, requests

from rows import frame, record


def at(minute):
    return dt.datetime(2026, 1, 1, 23, minute)


def reply(reply_id, run, group, minute, text=None, status=200, usage=None, stop="end_turn", model="m"):
    body = None if status is None else json.dumps({"content": [] if text is None else [{"type": "text", "text": text}], "usage": usage, "stop_reason": stop})
    return reply_id, run, group, at(minute), status, model, body


def replies(spark, rows):
    return spark.createDataFrame(rows, "reply_id long, run_id long, group_key string, requested_at timestamp, status_code int, model string, body string")


def request(request_id, run, group, minute, prompt="p", cut=False):
    body = json.dumps({"max_tokens": 900, "messages": [{"role": "user", "content": prompt}]}, ensure_ascii=request_id % 2 == 0)
    return request_id, run, group, at(minute), body[:-4] if cut else body


def asked(spark, rows):
    return spark.createDataFrame(rows, "request_id long, run_id long, group_key string, built_at timestamp, request string")


def test_unanswered_requests(spark):
    sent = [request(1, 1, None, 0), request(2, 1, "A", 0), request(3, 1, "A", 5), request(4, 1, "A", 5), request(5, 1, "A", 9, cut=True),
            request(6, 2, None, 0, cut=True), request(7, 3, "B", 0)]
    got = [reply(1, 1, None, 1, "text"), reply(2, 1, "A", 1, status=500), reply(3, 1, "A", 2, status=None), reply(4, 9, "Z", 1), reply(5, 2, "A", 1, "other group")]
    found = {(r.run_id, r.group_key): (r.request_id, r.request, r.attempts, r.last_status) for r in
             requests.unanswered(asked(spark, sent), replies(spark, got)).collect()}
    assert found == {(1, "A"): (4, sent[3][4], 2, None), (2, None): (None, None, 0, None), (3, "B"): (7, sent[6][4], 0, None)}


def test_role_coverage(spark):
    prompt = "Advise.\njob_role: Nurse ; automation_risk_pct: 1.0\njob_role: NURSE\njob_role: Ingénieur Qualité ; x\n job_role: Hidden\njob_role:  ; x\njob_role: Lawyer ; y"
    stored = spark.createDataFrame([
        (1, None, 10, "Entreprises\n- • nurse : keep\n* Ingénieur qualité\t: x\nPlumber : y"), (1, "A", 11, "Entreprises\nNurse : x"), (2, None, 12, "")],
        "run_id long, group_key string, reply_id long, recommendations string")
    sent = [request(1, 1, None, 0, prompt), request(2, 1, None, 0, "job_role: Plumber ; z"), request(3, 2, None, 0, prompt, cut=True), request(4, 5, None, 0, prompt)]
    found = {(r.run_id, r.group_key): tuple(r)[2:] for r in requests.role_coverage(asked(spark, sent), stored).collect()}
    assert found == {(1, None): (4, 3, 0.75), (1, "A"): (0, 0, None), (2, None): (0, 0, None)}


def test_model_usage(spark):
    got = [reply(1, 1, None, 1, "t", usage={"input_tokens": 5, "output_tokens": 7}, stop="max_tokens"), reply(2, 1, None, 2, usage={"input_tokens": 2.5, "output_tokens": 1}),
           reply(3, 1, None, 3, status=None), reply(4, 1, None, 4, status=529, usage=[1], model="other")]
    found = {r.model: tuple(r) for r in requests.model_usage(replies(spark, got)).collect()}
    day = dt.date(2026, 1, 1)
    assert found == {"m": (day, "m", 3, 5, 8, 1), "other": (day, "other", 1, 0, 0, 0)}


def test_role_decisions(spark):
    curated = quality.curate(frame(spark, [record(job_role="Nurse"), record(job_role="NURSE", avg_salary_usd="40000"), record(job_role="Lawyer"), record(job_role="--")]))[0]
    text = lambda *lines: json.dumps({"recommendations": "\n".join(lines)})
    files = [(1, "a", 1, at(1), text("Entreprises", "Nurse : replaced")), (2, "a", 1, at(3), text("Personnes exposées", "• nurse : retrain", "Nurse : second")),
             (3, "b", 1, at(2), text("Entreprises", "nurse : automate", "Clerk : none")), (4, "c", 1, at(2), text("Entreprises", "Nurse : newer id"))]
    stored = spark.createDataFrame(files, "file_id long, path string, run_id long, written_at timestamp, content string")
    found = {r.role: tuple(r)[1:] for r in requests.role_decisions(curated, stored).collect()}
    assert found == {"nurse": (2, 45.0, 62500.0, "retrain", "newer id", None), "lawyer": (1, 45.0, 85000.0, None, None, None)}


def test_role_coverage_computes_each_role_once(spark):
    asked = spark.createDataFrame([(1, "all", "{}")], "run_id long, group_key string, request string")
    stored = spark.createDataFrame([(1, "all", "")], "run_id long, group_key string, recommendations string")
    plan = requests.role_coverage(asked, stored)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"[^\p{L}\p{Nd}]+") == 2  # one for prompts and one for replies
