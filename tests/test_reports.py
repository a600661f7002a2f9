import math

import pytest
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.operators import enrich, reports
from occurisk.plans import curation


@pytest.fixture(scope="module")
def curated(spark, sf001):
    return curation.curated(spark, sf001).cache()


def mean(values):
    vals = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    return sum(vals) / len(vals) if vals else None


def close(a, b):
    return (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_role_summary_and_rankings(curated):
    rows = curated.collect()
    by_role = {}
    for r in rows:
        by_role.setdefault(r.job_role, []).append(r)
    summary = {r.job_role: r for r in reports.role_summary(curated).collect()}
    assert set(summary) == set(by_role)
    for role, mine in by_role.items():
        s = summary[role]
        assert s.rows == len(mine)
        for out, src in reports.ROLE_MEANS:
            assert close(s[out], mean([m[src] for m in mine])), (role, out)
    want = sorted(by_role, key=lambda k: (-mean([m.automation_risk_pct for m in by_role[k]]), k))
    got = reports.top_risk_roles(curated).orderBy("rank").collect()
    assert [r.job_role for r in got] == want[:10]
    strategic = reports.strategic_roles(curated).orderBy("rank").collect()
    assert [r.job_role for r in strategic] == want[:20]
    hours = lambda k: mean([m.training_hours_needed for m in by_role[k]])
    upskill = sorted(by_role, key=lambda k: (hours(k) is None, -(hours(k) or 0), k))[:12]
    assert [r.job_role for r in reports.upskilling_roles(curated).orderBy("rank").collect()] == upskill
    exp = reports.experience_vs_risk(curated).collect()
    assert all(r.education_score == max(r.mean_experience_years, 0.0) for r in exp)


def test_distinct_roles_and_variants(spark, sf001, curated):
    roles = sorted({r.job_role for r in curated.select("job_role").collect()})
    got = [r.job_role for r in reports.distinct_roles(curated).orderBy("role_no").collect()]
    assert got == roles
    raw = curation.raw(spark, sf001).select("job_role").collect()
    counts = {}
    for r in raw:
        role = r.job_role.strip(" ") if r.job_role is not None else None
        if role:
            counts[role] = counts.get(role, 0) + 1
    keys = {}
    for role in counts:
        keys.setdefault(role.lower(), set()).add(role)
    want = sorted((k, role, counts[role]) for k, rs in keys.items() if len(rs) >= 2 for role in rs)
    got = sorted((r.role_key, r.job_role, r.rows) for r in reports.role_spelling_variants(curation.raw(spark, sf001)).collect())
    assert got == want
    unmapped = {r.job_role: r.rows for r in reports.unmapped_roles(curated).collect()}
    other = [r.job_role for r in curated.where(F.col("domain") == "Other").select("job_role").collect()]
    assert unmapped == {k: other.count(k) for k in set(other)}


def test_labels_clip_and_domain(spark):
    df = spark.createDataFrame(
        [("a", 74.35, 212.5), ("b", 70.0, 213.5), ("c", None, None), ("d", 0.25, 0.4)],
        "job_role string, mean_risk_pct double, mean_training_hours double")
    got = {r.job_role: (r.risk_label, r.hours_label) for r in reports.format_labels(df).collect()}
    assert got == {"a": ("74.4%", "212 h"), "b": ("70.0%", "214 h"), "c": (None, None), "d": ("0.2%", "0 h")}
    g = spark.createDataFrame([(1.5,), (-0.2,), (None,), (float("nan"),)], "job_growth_rate double")
    out = [r.growth_floor_zero for r in enrich.clip_lower(g, "job_growth_rate", "growth_floor_zero").collect()]
    assert out[:3] == [1.5, 0.0, None] and math.isnan(out[3])
    older = spark.createDataFrame([("Retail",), (None,)], "industry string")
    assert [r.domain for r in enrich.ensure_domain(older).collect()] == ["Retail", None]
    newer = older.withColumn(S.DOMAIN, F.lit(None).cast("string"))
    assert [r.domain for r in enrich.ensure_domain(newer).collect()] == [None, None]


def test_economic_columns_are_required(curated):
    with pytest.raises(ValueError, match="job_demand_index"):
        reports.strategic_roles(curated.drop("job_demand_index"))


def test_factors_salaries_and_rows_of_a_role(spark):
    """Hand-written means; NULL and NaN take no part in them."""
    factors = [column for _, _, column in S.FACTORS]
    nan = float("nan")
    rows = [
        ("Nurse", "Health", 10.0, 100.0, 1.0, 2.0, 3.0, 4.0, 5.0),
        ("Nurse", "Health", 30.0, None, 3.0, None, nan, 4.0, 7.0),
        ("nurse", "Health", 50.0, 300.0, 8.0, 8.0, 9.0, 1.0, 0.0),
        ("Clerk", "Office", 50.0, None, None, 1.0, 1.0, 1.0, 1.0),
    ]
    schema = ", ".join(["job_role string", "domain string", f"{S.RISK_PCT} double", "avg_salary_usd double", *(f"{c} double" for c in factors)])
    df = spark.createDataFrame(rows, schema)
    df = df.withColumns({c: F.lit(0.0) for c in S.ECONOMIC_COLUMNS if c not in df.columns})
    profile = {}
    for r in reports.factor_profile(df).orderBy("factor_no").collect():
        profile.setdefault(r.job_role, []).append(r.mean_pct)
    assert profile == {"Nurse": [2.0, 2.0, 3.0, 4.0, 6.0], "nurse": [8.0, 8.0, 9.0, 1.0, 0.0], "Clerk": [None, 1.0, 1.0, 1.0, 1.0]}
    health = [r.mean_pct for r in reports.domain_factor_profile(df).filter("domain = 'Health'").orderBy("factor_no").collect()]
    assert health == [4.0, 5.0, 6.0, 3.0, 4.0]
    salaries = [tuple(r) for r in reports.salary_vs_risk(df).select("job_role", "mean_risk_pct", "mean_salary_usd", "rank").orderBy("rank").collect()]
    assert salaries == [("Clerk", 50.0, None, 1), ("nurse", 50.0, 300.0, 2), ("Nurse", 20.0, 100.0, 3)]
    assert sorted(r[S.RISK_PCT] for r in reports.rows_for_role(df, "Nurse").collect()) == [10.0, 30.0]
