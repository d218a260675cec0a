"""Queries whose exact output is open, checked against the laws they must satisfy."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from casework import jobs
from casework.operators import model
from tests.conftest import table_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return table_folder(request.param)


def test_closure_model_scores_held_out_requests_well(spark, root, duck_for):
    scores = jobs.closure_time_model(spark, root)
    assert scores.columns == ["unique_key", "p_close_72h"]
    rows = scores.collect()
    expected = duck_for(root).execute(
        "SELECT count(*) FROM case_details d JOIN case_complaint c USING (unique_key) "
        "JOIN case_location l USING (unique_key) WHERE d.created_date >= TIMESTAMP '2025-01-01'").fetchone()[0]
    assert len(rows) == expected
    assert len({r.unique_key for r in rows}) == len(rows)
    assert all(0.0 <= r.p_close_72h <= 1.0 for r in rows)
    labelled = model.scored_with_labels(jobs._cd(spark, root), jobs._cmp(spark, root), jobs._loc(spark, root), scores)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_close_72h", labelCol="label").evaluate(labelled)
    assert auc >= 0.70


def test_kmeans_is_a_fixed_point(spark, root, duck_for):
    centres = jobs.hotspot_kmeans(spark, root).collect()
    assert [r.cluster_id for r in centres] == list(range(8))
    points = duck_for(root).execute(
        "SELECT latitude, longitude FROM case_location "
        "WHERE latitude BETWEEN 40.4774 AND 40.9176 AND longitude BETWEEN -74.2591 AND -73.7002").fetchall()
    members = {i: [] for i in range(8)}
    for lat, lon in points:
        d = [(lat - c.latitude) ** 2 + (lon - c.longitude) ** 2 for c in centres]
        members[d.index(min(d))].append((lat, lon))
    assert sum(r.n_points for r in centres) == len(points)
    for c in centres:
        pts = members[c.cluster_id]
        assert c.n_points == len(pts) > 0
        assert abs(sum(p[0] for p in pts) / len(pts) - c.latitude) <= 1e-6
        assert abs(sum(p[1] for p in pts) / len(pts) - c.longitude) <= 1e-6


def test_approx_distinct_zips_within_tolerance(spark, root, duck_for):
    got = {r.borough: r.approx_zips for r in jobs.approx_distinct_zips(spark, root).collect()}
    exact = dict(duck_for(root).execute(
        "SELECT borough, count(DISTINCT incident_zip) FILTER (WHERE incident_zip <> 'N/A') "
        "FROM case_location GROUP BY borough").fetchall())
    assert set(got) == set(exact)
    for borough, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(got[borough] - n) <= allowed, (borough, got[borough], n)


def test_approx_quantiles_within_rank_error(spark, root, duck_for):
    got = jobs.approx_resolution_quantiles(spark, root).collect()
    con = duck_for(root)
    hours = {}
    for agency, h in con.execute(
            "SELECT c.agency, (epoch_us(d.closed_date) - epoch_us(d.created_date)) / 3600000000.0 "
            "FROM case_details d JOIN case_complaint c USING (unique_key) "
            "WHERE d.status = 'Closed' AND d.created_date IS NOT NULL AND d.closed_date IS NOT NULL").fetchall():
        hours.setdefault(agency, []).append(h)
    assert {r.agency for r in got} == set(hours)
    for r in got:
        values = sorted(hours[r.agency])
        n = len(values)
        assert r.n_closed == n
        for p, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks, (r.agency, p, v)
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1, (r.agency, p, v)


def test_kmeans_keeps_every_cluster_populated(spark):
    from casework.operators import places

    # Invented locations: two tight groups, far fewer natural groups than clusters.
    points = [(40.60 + i * 1e-4, -73.90) for i in range(30)] + [(40.80, -73.80 + i * 1e-4) for i in range(30)]
    loc = spark.createDataFrame(points, "latitude double, longitude double")
    out = places.hotspot_kmeans(loc, k=8).collect()
    assert len(out) == 8 and sum(r.n_points for r in out) == 60
    assert min(r.n_points for r in out) > 0
