"""Builders of small made-up job records for tests."""

import datetime as dt

from occurisk import schema as S

BASE = {
    "record_id": 1, "job_role": "Nurse", "industry": "Health", "education_level": "Master",
    "ai_tool_availability": "High", "automation_risk_score": "0.45", "task_repetition_level": "0.1",
    "creativity_requirement": "0.5", "physical_labor_level": "0.2", "analytical_complexity": "0.4",
    "social_interaction_level": "0.6", "avg_salary_usd": "85000.75", "experience_required_years": "13.9",
    "job_demand_index": "0.5", "job_growth_rate": "-0.02", "skill_complexity_score": "7",
    "training_hours_needed": "120.5", "ai_dependency_current": "0.3", "ai_dependency_future": "0.6",
    "source_file": "landing/jobs/dt=2026-01-01/feed-0100.csv",
    "surveyed_at": dt.datetime(2026, 1, 1, 0, 30), "landed_at": dt.datetime(2026, 1, 1, 1, 0),
}


def record(**changes):
    row = dict(BASE)
    row.update(changes)
    return tuple(row[c] for c in S.RAW_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, S.raw_schema())
