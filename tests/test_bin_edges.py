"""Candidate split points checked against a brute-force reading of the training rows."""

import bisect

from tabular_learn.operators.features import SITE_FEATURES
from tabular_learn.plans import sites


def test_bin_edges_within_allowed_rank_error(spark, sf001):
    rows = sites.training_rows_view(spark, sf001).collect()
    n = len(rows)
    edges = {}
    for r in sites.feature_bin_edges(spark, sf001).collect():
        edges.setdefault(r["feature"], []).append((r["edge_no"], r["edge"]))
    assert set(edges) == set(SITE_FEATURES)
    for j, name in enumerate(SITE_FEATURES):
        values = sorted(r["features"][j] for r in rows)
        distinct = sorted(set(values))
        got = [e for _, e in sorted(edges[name])]
        assert got == sorted(got)
        if len(distinct) <= 32:
            assert got == [(a + b) / 2 for a, b in zip(distinct, distinct[1:])]
            continue
        assert len(got) <= 31
        targets = [k * n / 32 for k in range(1, 32)]
        for e in got:
            lo, hi = bisect.bisect_left(values, e), bisect.bisect_right(values, e)
            # some target rank must lie within 1% of n of the edge's rank range
            assert any(lo - 0.01 * n <= t <= hi + 0.01 * n for t in targets), (name, e)
