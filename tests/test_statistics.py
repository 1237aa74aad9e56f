"""Statistics checked against brute-force answers computed with numpy on collected values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickprep.plans import jobs

from .conftest import data_dir


@pytest.fixture(scope="module")
def prepared(spark):
    rows = jobs._prepared(spark, data_dir("sf0.01")).select(
        "price", "price_normalized", "hour_of_day", "hour_normalized", "event_weight",
        "category_code_encoded", "brand_encoded").collect()
    return {c: np.array([r[c] for r in rows], dtype=float) for c in rows[0].asDict()}


def test_histogram(spark, prepared):
    p = prepared["price"]
    lo, hi = p.min(), p.max()
    idx = np.minimum(np.floor((p - lo) * 50 / (hi - lo)), 49).astype(int)
    expected = np.bincount(idx, minlength=50)
    got = sorted(jobs.price_histogram(spark, data_dir("sf0.01")).collect(), key=lambda r: r.bin)
    assert [r.rows for r in got] == list(expected)
    assert got[0].lower == pytest.approx(lo) and got[-1].upper == pytest.approx(hi)


def test_density(spark, prepared):
    p = prepared["price"]
    n, lo, hi = len(p), p.min(), p.max()
    h = p.std(ddof=1) * n ** -0.2
    got = sorted(jobs.price_density(spark, data_dir("sf0.01")).collect(), key=lambda r: r.point)
    assert len(got) == 200
    for r in got[::37]:
        x = lo + r.point * (hi - lo) / 199
        dens = np.exp(-0.5 * ((x - p) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert r.x == pytest.approx(x)
        assert r.density == pytest.approx(dens, rel=1e-9)
        assert r.overlay == pytest.approx(dens * n * (hi - lo) / 50, rel=1e-9)


def test_correlations(spark, prepared):
    cols = ["price", "event_weight", "hour_of_day", "category_code_encoded", "brand_encoded"]
    got = {(r.a, r.b): r.r for r in jobs.feature_correlations(spark, data_dir("sf0.01")).collect()}
    assert len(got) == 25
    m = np.corrcoef(np.vstack([prepared[c] for c in cols]))
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            assert got[(a, b)] == pytest.approx(m[i, j], abs=1e-9)


def test_summary(spark, prepared):
    got = {r.column: r for r in jobs.feature_summary_stats(spark, data_dir("sf0.01")).collect()}
    for c in ["price", "price_normalized", "hour_of_day", "hour_normalized"]:
        v = prepared[c]
        assert (got[c].min, got[c].max) == (pytest.approx(v.min()), pytest.approx(v.max()))
        assert got[c].mean == pytest.approx(v.mean())


def test_approximate_queries_within_bounds(spark):
    folder = data_dir("sf0.01")
    lake = jobs.table(spark, folder, "event_lake")
    exact_users = {(r.year, r.month, r.day): r.n for r in
                   lake.groupBy("year", "month", "day").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in jobs.approx_distinct_users_daily(spark, folder).collect():
        e = exact_users[(r.year, r.month, r.day)]
        assert (r.users == 0) if e == 0 else abs(r.users - e) <= 0.05 * e

    prices = np.sort(np.array([r.price for r in lake.filter(
        F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") > 0)).select("price").collect()]))
    n = len(prices)
    for r in jobs.approx_price_quantiles(spark, folder).collect():
        first = np.searchsorted(prices, r.price, "left") + 1
        last = np.searchsorted(prices, r.price, "right")
        assert first <= r.q * n + 0.001 * n and last >= r.q * n - 0.001 * n

    counts = {r.product_id: r["count"] for r in lake.filter(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    top = jobs.approx_top_products(spark, folder).collect()
    total = sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[19]
    listed = {r.product_id for r in top}
    assert len(top) == 20
    assert all(abs(r.events - counts[r.product_id]) <= 0.001 * total for r in top)
    assert all(p in listed for p, c in counts.items() if c > twentieth + 0.002 * total)


def test_top_missing_feature_columns(spark):
    folder = data_dir("odd")
    feats = jobs.prepare_features(spark, folder)
    rows = feats.collect()
    missing = {c: sum(1 for r in rows if r[c] is None or (isinstance(r[c], float) and math.isnan(r[c])))
               for c in feats.columns}
    expected = sorted(missing.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.column, r.missing) for r in jobs.top_missing_feature_columns(spark, folder).collect()]
    assert sorted(got, key=lambda kv: (-kv[1], kv[0])) == expected
