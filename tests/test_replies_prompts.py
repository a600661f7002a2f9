import json

from pyspark.sql import functions as F

from occurisk.operators import prompts, quality, ranking, replies
from occurisk.plans import curation
from occurisk.sources import tables


def model_text(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    content = doc.get("content") if isinstance(doc, dict) else None
    if not isinstance(content, list) or not content or not isinstance(content[0], dict):
        return None
    text = content[0].get("text")
    return text if isinstance(text, str) else None


def test_response_text_matches_json_module(spark, sf001):
    rep = tables.advice_replies(spark, sf001)
    got = {r.reply_id: r.text for r in replies.extract_response_text(rep).select("reply_id", "text").collect()}
    want = {r.reply_id: model_text(r.body) for r in rep.select("reply_id", "body").collect()}
    assert got == want


def test_store_advice_picks_latest_text(spark, sf001):
    rep = tables.advice_replies(spark, sf001).collect()
    best = {}
    for r in rep:
        text = model_text(r.body)
        if text is None:
            continue
        key = (r.run_id, r.group_key)
        if key not in best or (r.requested_at, r.reply_id) > best[key][0]:
            best[key] = ((r.requested_at, r.reply_id), r.reply_id, text)
    got = {(r.run_id, r.group_key): (r.reply_id, r.recommendations)
           for r in replies.store_advice(tables.advice_replies(spark, sf001)).collect()}
    assert got == {k: (v[1], v[2]) for k, v in best.items()}


def test_reply_health_counts(spark, sf001):
    rep = tables.advice_replies(spark, sf001)
    health = {r.run_id: r for r in replies.reply_health(rep).collect()}
    rows = rep.collect()
    for run in list(health)[:20]:
        mine = [r for r in rows if r.run_id == run]
        h = health[run]
        assert h.attempts == len(mine)
        assert h.with_text == sum(model_text(r.body) is not None for r in mine)
        assert h.timeouts == sum(r.status_code is None for r in mine)
        groups = {r.group_key for r in mine}
        assert h.groups == len(groups)
        assert h.groups_without_text == sum(
            all(model_text(r.body) is None for r in mine if r.group_key == g) for g in groups)


def test_extremes_match_sorting(spark, sf001):
    cur = curation.curated(spark, sf001)
    rows = cur.select("record_id", "landed_at", "automation_risk_pct", "domain").collect()
    high = sorted(rows, key=lambda r: (-r.automation_risk_pct, r.record_id, r.landed_at))[:6]
    low = sorted(rows, key=lambda r: (r.automation_risk_pct, r.record_id, r.landed_at))[:6]
    got_high = ranking.highest_risk_rows(cur.repartition(7)).orderBy("rank").collect()
    got_low = ranking.lowest_risk_rows(cur.repartition(3)).orderBy("rank").collect()
    assert [(r.record_id, r.automation_risk_pct) for r in got_high] == [(r.record_id, r.automation_risk_pct) for r in high]
    assert [(r.record_id, r.automation_risk_pct) for r in got_low] == [(r.record_id, r.automation_risk_pct) for r in low]
    by_domain = ranking.extremes_by_domain(cur).collect()
    for d in {r.domain for r in rows}:
        mine = [r for r in rows if r.domain == d]
        want = sorted(mine, key=lambda r: (-r.automation_risk_pct, r.record_id, r.landed_at))[:6]
        got = sorted((r for r in by_domain if r.domain == d and r.side == "high"), key=lambda r: r.rank)
        assert [r.record_id for r in got] == [r.record_id for r in want]


def test_prompt_blocks_and_requests(spark, sf001):
    cur = curation.curated(spark, sf001)
    p1 = {r.group_key: r for r in prompts.build_prompts(cur).collect()}
    p2 = {r.group_key: r for r in prompts.build_prompts(cur.repartition(5)).collect()}
    assert {k: v.prompt for k, v in p1.items()} == {k: v.prompt for k, v in p2.items()}
    high = ranking.highest_risk_rows(cur).orderBy("rank").collect()
    want = "\n".join(
        f"job_role: {r.job_role} ; automation_risk_pct: {r.automation_risk_pct!r} ; "
        f"task_repetition_pct: {r.task_repetition_pct!r} ; creativity_requirement_pct: {r.creativity_requirement_pct!r}"
        for r in high)
    assert p1[None].high_block == want
    for row in p1.values():
        assert row.prompt.index(row.high_block) < row.prompt.index(row.low_block)
        for header in ("Personnes exposées", "Entreprises", "Postes à préserver"):
            assert header in row.prompt
    serial = prompts.serialize_rows(ranking.highest_risk_rows(cur), ranking.lowest_risk_rows(cur)).first()
    assert serial.high_block == p1[None].high_block and serial.low_block == p1[None].low_block
    for r in prompts.build_requests(prompts.build_prompts(cur)).collect():
        body = json.loads(r.request)
        assert body["max_tokens"] == 900 and body["temperature"] == 0.2
        assert body["messages"] == [{"role": "user", "content": r.prompt}]


def test_group_top_k_is_limited_before_shuffle(spark, sf001):
    cur = curation.curated(spark, sf001)
    plan = ranking.extreme_rows_by(cur, "domain", "high")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_serializing_no_rows_gives_empty_blocks(spark, sf001):
    rows = quality.curate(spark.read.parquet(f"{sf001}/job_records.parquet").limit(0))[0]
    serial = prompts.serialize_rows(ranking.highest_risk_rows(rows), ranking.lowest_risk_rows(rows)).collect()
    assert [tuple(r) for r in serial] == [("", "")]
