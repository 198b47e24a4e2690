"""Approximate jobs stay within their stated error bounds against exact answers."""

import math
from collections import Counter

from pyspark.sql import functions as F

from rillet.operators.sketches import frequent_item_counts, heavy_hitters
from rillet.plans import keyed, messages, salary


def test_quantiles_within_rank_bound(spark, sf_mid):
    rows = salary.banded_salaries(spark, sf_mid).select("band", "salary").collect()
    by_band = {}
    for r in rows:
        by_band.setdefault(r.band, []).append(r.salary)
    got = {r.band: r for r in salary.band_salary_quantiles_approx(spark, sf_mid).collect()}
    assert set(got) == set(by_band)
    for name, values in by_band.items():
        values.sort()
        n = len(values)
        assert got[name].row_count == n
        assert got[name].p50_salary <= got[name].p90_salary
        for q, est in ((0.5, got[name].p50_salary), (0.9, got[name].p90_salary)):
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_distinct_keys_within_five_percent(spark, sf_mid):
    exact = {r.h: (r.n, r.k) for r in keyed.readings(spark, sf_mid)
             .groupBy(F.date_trunc("hour", "sent_at").alias("h"))
             .agg(F.count("*").alias("n"), F.countDistinct("key_id").alias("k")).collect()}
    got = keyed.key_distinct_per_hour_approx(spark, sf_mid).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[r.hour_start]
        assert r.row_count == n and abs(r.approx_keys - k) <= 0.05 * k


def test_heavy_hitters_bounds(spark, sf_mid):
    lines = messages.message_lines(spark, sf_mid)
    texts = [r.text for r in lines.select("text").collect()]
    n, exact = len(texts), Counter(texts)
    got = {r.text: r.est_count for r in messages.line_heavy_hitters_approx(spark, sf_mid).collect()}
    assert all(t in got for t, c in exact.items() if c >= 0.01 * n)
    assert all(exact[t] >= 0.009 * n and abs(exact[t] - c) <= 0.001 * n for t, c in got.items())


def test_misra_gries_against_brute_force(spark):
    # Skewed made-up stream: one item is a third of all rows.
    items = ["hot"] * 600 + [f"w{i % 97}" for i in range(1200)] + [f"rare{i}" for i in range(200)]
    df = spark.createDataFrame([(t,) for t in items], "t string").repartition(5)
    exact, n = Counter(items), len(items)
    counts = {r.t: r.est_count for r in frequent_item_counts(df, "t", 20).collect()}
    for item, est in counts.items():
        assert exact[item] - n / 21 <= est <= exact[item]
    assert "hot" in {r.t for r in heavy_hitters(df, "t", 0.2, 0.05).collect()}


def test_wallclock_windows_cover_every_row_once(spark, sf_small):
    got = salary.band_wallclock_tumbling_2s(spark, sf_small).collect()
    final = {r.band: r.row_count for r in salary.band_salary_final_avg(spark, sf_small).collect()}
    per_band = {}
    for r in got:
        assert (r.window_end - r.window_start).total_seconds() == 2
        per_band[r.band] = per_band.get(r.band, 0) + r.row_count
    assert per_band == final
