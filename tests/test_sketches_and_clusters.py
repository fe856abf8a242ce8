"""Approximate aggregates within their stated bounds; clusters against union-find."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from carrierlake import jobs
from carrierlake.operators.components import connected_components


def _check_quantile(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    assert v in values
    assert below <= math.ceil((q + 0.01) * n)
    assert at_or_below >= math.floor((q - 0.01) * n)


def test_premium_quantiles_within_rank_bounds(spark, sf001):
    star = jobs.star(spark, sf001)
    rows = star["fact_policy"].join(star["dim_customer"].select("customer_key", "state"), "customer_key") \
        .select("state", "annual_premium").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault(r.state, []).append(r.annual_premium)
    for r in jobs.premium_quantiles_by_state(spark, sf001).collect():
        values = groups[r.state]
        assert r.policies == len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            _check_quantile(values, q, v)


def test_approx_customers_close_to_exact(spark, sf001):
    star = jobs.star(spark, sf001)
    exact = {r.agency_region: (r.n, r.c) for r in star["fact_policy"].join(star["dim_agent"], "agent_key")
             .groupBy("agency_region").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_key").alias("c"))
             .collect()}
    for r in jobs.approx_customers_by_region(spark, sf001).collect():
        n, c = exact[r.agency_region]
        assert r.policies == n
        assert abs(r.approx_customers - c) <= (0 if c <= 100 else 0.05 * c)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    # Made-up customer ids and tokens, with a long chain and an isolated node.
    edges = [("c5", "t1"), ("c3", "t1"), ("c3", "t2"), ("c1", "t2"), ("c9", "t3"), ("c8", "t3"),
             ("c7", "t4"), ("c6", "t5"), ("c6", "t4"), ("c2", "t6")]
    for i in range(10, 30):
        edges += [(f"d{i}", f"u{i}"), (f"d{i + 1}", f"u{i}")]
    got = {r.c: r.component for r in connected_components(
        spark.createDataFrame(edges, "c string, t string"), "c", "t").collect()}
    by_token: dict = {}
    for c, t in edges:
        by_token.setdefault(t, []).append(c)
    pairs = [(cs[0], c) for cs in by_token.values() for c in cs]
    assert got == _union_find(pairs)


def test_identity_clusters_cover_every_customer(spark, sf001):
    rows = jobs.customer_identity_clusters(spark, sf001).collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids))
    sizes: dict = {}
    for r in rows:
        sizes[r.cluster_id] = sizes.get(r.cluster_id, 0) + 1
        assert r.cluster_id <= r.customer_id
    assert all(sizes[r.cluster_id] == r.cluster_size for r in rows)


def test_identity_clusters_match_union_find_on_landed_data(spark, sf001):
    policies = jobs.validated_tables(spark, sf001)[0].select("customer_id", "ssn", "email").collect()
    pairs, by_token = [], {}
    for r in policies:
        digits = "".join(ch for ch in (r.ssn or "") if ch.isdigit())
        email = (r.email or "").strip(" ").lower()
        for token in ([f"s{digits}"] if len(digits) == 9 else []) + ([f"e{email}"] if email else []):
            by_token.setdefault(token, []).append(r.customer_id)
        pairs.append((r.customer_id, r.customer_id))
    for ids in by_token.values():
        pairs += [(ids[0], other) for other in ids]
    expected = _union_find(pairs)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, sf001).collect()}
    sizes: dict = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {c: (root, sizes[root]) for c, root in expected.items()}
