import pytest
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.operators import clean, quality
from occurisk.plans import curation

from rows import frame, record


def curate_one(spark, **changes):
    raw = frame(spark, [record(**changes)])
    cur, quar = quality.curate(raw)
    return cur.collect(), quar.collect(), quality.curate(raw, on_null="drop")[1].collect()


@pytest.mark.parametrize("changes, where, check", [
    ({"job_role": "  NURSE "}, "curated", lambda r: (r.job_role, r.domain) == ("NURSE", "Healthcare")),
    ({"job_role": "Nurse\t"}, "curated", lambda r: r.domain == "Other"),
    ({"job_role": " Nurse"}, "curated", lambda r: r.domain == "Other"),
    ({"job_role": "Software  Engineer"}, "curated", lambda r: r.domain == "Other"),
    ({"job_role": None}, "quarantine", lambda r: r.domain == "Other"),
    ({"job_role": "   "}, "quarantine", lambda r: r.job_role == ""),
    ({"ai_tool_availability": None}, "curated", lambda r: r.ai_tool_availability == "Unknown"),
    ({"ai_tool_availability": "  "}, "curated", lambda r: r.ai_tool_availability == "Unknown"),
    ({"ai_tool_availability": " high "}, "curated", lambda r: r.ai_tool_availability == "high"),
    ({"ai_tool_availability": "\t"}, "curated", lambda r: r.ai_tool_availability == "\t"),
    ({"automation_risk_score": "0"}, "curated", lambda r: r.risk_level == "Low"),
    ({"automation_risk_score": "0.3"}, "curated", lambda r: (r.risk_level, r.automation_risk_pct) == ("Low", 30.0)),
    ({"automation_risk_score": "0.7"}, "curated", lambda r: r.risk_level == "Medium"),
    ({"automation_risk_score": "0.7000001"}, "curated", lambda r: r.risk_level == "High"),
    ({"automation_risk_score": "1"}, "curated", lambda r: r.risk_level == "High"),
    ({"automation_risk_score": "0.30004"}, "curated", lambda r: (r.automation_risk_pct, r.risk_level) == (30.0, "Medium")),
    ({"automation_risk_score": "0.01005"}, "curated", lambda r: r.automation_risk_pct == 1.01),
    ({"automation_risk_score": " 4.5e-1 "}, "curated", lambda r: r.automation_risk_score == 0.45),
    ({"automation_risk_score": "1.2"}, "quarantine", lambda r: r.automation_risk_score == 1.2),
    ({"automation_risk_score": "-0.1"}, "quarantine", lambda r: True),
    ({"automation_risk_score": "NaN"}, "quarantine", lambda r: r.automation_risk_score != r.automation_risk_score),
    ({"avg_salary_usd": "30000"}, "curated", lambda r: r.avg_salary_usd == 30000),
    ({"avg_salary_usd": "180000"}, "curated", lambda r: r.avg_salary_usd == 180000),
    ({"avg_salary_usd": "180000.5"}, "quarantine", lambda r: True),
    ({"avg_salary_usd": "29999.99"}, "quarantine", lambda r: True),
    ({"avg_salary_usd": "1.2e5"}, "curated", lambda r: r.avg_salary_usd == 120000),
    ({"experience_required_years": "14.5"}, "quarantine", lambda r: r.experience_required_years == 14.5),
    ({"experience_required_years": "14"}, "curated", lambda r: r.experience_required_years == 14),
    ({"skill_complexity_score": "7"}, "curated", lambda r: r.skill_complexity_score == 7.0),
    ({"training_hours_needed": None}, "curated", lambda r: r.training_hours_needed is None),
    ({"training_hours_needed": "NaN"}, "curated", lambda r: r.training_hours_needed is None),
    ({"training_hours_needed": "1e12"}, "curated", lambda r: r.training_hours_needed is None),
    ({"training_hours_needed": "-5.5"}, "curated", lambda r: r.training_hours_needed == -5),
])
def test_edge_rows(spark, changes, where, check):
    cur, quar, _ = curate_one(spark, **changes)
    rows = cur if where == "curated" else quar
    assert len(rows) == 1 and len(cur) + len(quar) == 1
    assert check(rows[0])


@pytest.mark.parametrize("value", [None, "", "n/a", "N/A", "null", "0,5", "$72000", "64k", "85,000", "0.5d"])
def test_unparseable_risk_is_unknown(spark, value):
    cur, quar, dropped = curate_one(spark, automation_risk_score=value)
    assert cur == [] and len(quar) == 1 and dropped == []
    assert quar[0].automation_risk_score is None


def test_null_and_false_is_false(spark):
    cur, quar, dropped = curate_one(spark, automation_risk_score=None, avg_salary_usd="10")
    assert len(quar) == 1 and len(dropped) == 1


def test_derived_values(spark):
    cur, _, _ = curate_one(spark)
    r = cur[0]
    assert r.automation_exposure_pct == 23.33
    assert (r.avg_salary_usd, r.experience_required_years, r.training_hours_needed) == (85000, 13, 120)
    assert r.task_repetition_pct == 10.0


def test_curated_schema_and_order(spark):
    cur, quar = quality.curate(frame(spark, [record()]))
    assert tuple(cur.columns) == S.CURATED_COLUMNS
    assert cur.schema == S.curated_schema() or [f.dataType for f in cur.schema] == [
        f.dataType for f in S.curated_schema()]
    assert tuple(quar.columns) == S.QUARANTINE_COLUMNS


def test_metrics_partition_input(spark, sf001):
    raw = curation.raw(spark, sf001)
    m = quality.run_metrics(raw).first()
    cur, quar = quality.curate(raw)
    assert m.rows_input == raw.count() == m.rows_curated + m.rows_quarantine
    assert (m.rows_curated, m.rows_quarantine) == (cur.count(), quar.count())
    assert m.unknown_ai_tool == cur.where(F.col("ai_tool_availability") == "Unknown").count()


def test_quality_grades(spark):
    df = spark.createDataFrame([(10, 1), (10, 2), (10, 3), (0, 0)], "rows_input bigint, rows_quarantine bigint")
    got = [(r.quarantine_ratio, r.status) for r in quality.quality_status(df).collect()]
    assert got == [(0.1, "ok"), (0.2, "warning"), (0.3, "critical"), (None, "ok")]


def test_missing_column_is_named(spark):
    raw = frame(spark, [record()]).drop("industry")
    with pytest.raises(ValueError, match="industry"):
        clean.type_records(raw)


def test_curation_has_no_shuffle_or_udf(spark, sf001):
    cur = quality.curate(spark.read.parquet(f"{sf001}/job_records.parquet"))[0]
    plan = cur._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan


def test_reasons_count_every_broken_rule(spark):
    """A row that breaks two rules counts under both; valid rows count under none."""
    raw = frame(spark, [
        record(),
        record(automation_risk_score="7"),
        record(automation_risk_score="1.5", job_role="  "),
        record(automation_risk_score="high"),
        record(automation_risk_score=None),
        record(creativity_requirement="NaN"),
    ])
    reasons = {(r.rule, r.outcome): r.rows for r in quality.quarantine_reasons(raw).collect()}
    assert reasons == {
        ("automation_risk_score", "fail"): 2, ("automation_risk_score", "unknown"): 2,
        ("job_role", "fail"): 1, ("creativity_requirement", "fail"): 1,
    }
