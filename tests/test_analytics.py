import math
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from occurisk.operators import approx
from occurisk.plans import curation


def test_approx_bounds(spark, sf001):
    cur = curation.curated(spark, sf001)
    exact = {r.domain: r.n for r in cur.groupBy("domain").agg(F.count_distinct("record_id").alias("n")).collect()}
    for r in approx.approx_distinct_records(cur).collect():
        assert abs(r.est_records - exact[r.domain]) <= 0.05 * exact[r.domain]
    values = {}
    for r in cur.select("domain", "automation_risk_pct").collect():
        values.setdefault(r.domain, []).append(r.automation_risk_pct)
    for r in approx.approx_quantiles(cur).collect():
        v = values[r.domain]
        n = len(v)
        below = sum(x < r.value for x in v)
        at_or_below = sum(x <= r.value for x in v)
        assert below <= (r.quantile + 0.01) * n and at_or_below >= (r.quantile - 0.01) * n
    counts = {r.job_role: r.n for r in cur.groupBy("job_role").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.job_role: r.est_rows for r in approx.frequent_roles(cur).collect()}
    assert {k for k, v in counts.items() if v >= 0.05 * total} <= set(got)
    assert all(counts[k] >= 0.04 * total and abs(v - counts[k]) <= 0.005 * total for k, v in got.items())


def test_correlation_matches_numpy(spark, sf001):
    cur = curation.curated(spark, sf001)
    rows = cur.select("domain", "automation_risk_pct", "avg_salary_usd").collect()
    for r in approx.risk_salary_correlation(cur).collect():
        x = np.array([a.automation_risk_pct for a in rows if a.domain == r.domain])
        y = np.array([a.avg_salary_usd for a in rows if a.domain == r.domain], dtype=float)
        assert r.rows == len(x)
        assert math.isclose(r.correlation, np.corrcoef(x, y)[0, 1], rel_tol=1e-9, abs_tol=1e-12)


def brute_kmeans(points, k=4, rounds=100):
    names = sorted(points, key=lambda n: (-points[n][0], n))
    centres = [np.array(points[n][1]) for n in names[:k]]
    assign = None
    for _ in range(rounds):
        new = {n: min(range(k), key=lambda i: (np.linalg.norm(np.array(p[1]) - centres[i]), i))
               for n, p in points.items()}
        for i in range(k):
            members = [np.array(points[n][1]) for n in new if new[n] == i]
            if members:
                centres[i] = np.mean(members, axis=0)
        if new == assign:
            break
        assign = new
    return {n: (assign[n] + 1, float(np.linalg.norm(np.array(points[n][1]) - centres[assign[n]]))) for n in points}
