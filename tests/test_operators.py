"""Operators checked against straightforward Python versions on small
built inputs with ties, NULLs, day boundaries and a hot key."""

import datetime as dt
import itertools
import math
import random

import pytest

from pyspark.sql import functions as F

from emporia.operators.graph import bipartite_components
from emporia.operators.quantiles import medians
from emporia.operators.sequences import latest_before, longest_runs, sessionize
from emporia.plans.baskets import pair_counts

BASE = dt.datetime(2024, 3, 9, 23, 0)


def events(seed=1, n=400):
    """Made-up attempts: customer 7 is hot, times cross midnight, some ties."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        customer = 7 if rnd.random() < 0.4 else rnd.randint(1, 6)
        minutes = rnd.choice([0, 0, 5, 29, 30, 31, 45, 90, 600, 1440]) + rnd.randint(0, 3) * 30
        rows.append((i, customer, BASE + dt.timedelta(minutes=minutes * rnd.random() * 3), rnd.random() < 0.3))
    rows += [(1000, 7, BASE, False), (1001, 7, BASE, True)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "id bigint, customer_id bigint, t timestamp_ntz, ok boolean")


def brute_sessions(rows, gap):
    out = {}
    for c, group in itertools.groupby(sorted(rows, key=lambda r: (r[1], r[2], r[0])), key=lambda r: r[1]):
        start = prev = None
        for r in group:
            if prev is None or (r[2] - prev).total_seconds() > gap:
                start = r[2]
                out[(c, start)] = [start, 0, 0]
            out[(c, start)][0] = r[2]
            out[(c, start)][1] += 1
            out[(c, start)][2] += int(r[3])
            prev = r[2]
    return sorted((c, s, e, n, k) for (c, s), (e, n, k) in out.items())


def test_sessionize_matches_brute_force(spark):
    rows = events()
    got = sessionize(frame(spark, rows), "customer_id", "t", 1800, "id",
                     [F.count(F.lit(1)).alias("attempts"), F.count_if("ok").alias("successes")])
    got = sorted(tuple(r) for r in got.select("customer_id", "session_start", "session_end", "attempts", "successes").collect())
    assert got == brute_sessions(rows, 1800)


def brute_runs(rows):
    out = {}
    for c, group in itertools.groupby(sorted(rows, key=lambda r: (r[1], r[2], r[0])), key=lambda r: r[1]):
        best, run, start = None, 0, None
        for r in group:
            if not r[3]:
                if run == 0:
                    start = r[2]
                run += 1
                if best is None or run > best[0]:
                    best = (run, start)
            else:
                run = 0
        if best:
            out[c] = best
    return sorted((c, n, s) for c, (n, s) in out.items())


def test_longest_runs_matches_brute_force(spark):
    rows = [r for r in events(2) if r[0] != 1001]
    df = frame(spark, rows).withColumn("failed", ~F.col("ok"))
    got = sorted(tuple(r) for r in longest_runs(df, "customer_id", "t", "id", "failed").collect())
    assert got == brute_runs(rows)


def test_latest_before_matches_brute_force(spark):
    rows = events(3)
    logins = [(r[1], r[2]) for r in rows if r[3]]
    rnd = random.Random(4)
    probes = [(i, rnd.randint(1, 8), BASE + dt.timedelta(minutes=rnd.randint(-60, 5000))) for i in range(120)]
    probes.append((999, 7, logins[0][1]))
    p = spark.createDataFrame(probes, "pid bigint, customer_id bigint, at timestamp_ntz")
    e = spark.createDataFrame(logins, "customer_id bigint, t timestamp_ntz")
    got = {r.pid: r.last for r in latest_before(p, e, "pid", "customer_id", "at", "t", "last").collect()}
    for pid, c, at in probes:
        earlier = [t for cc, t in logins if cc == c and t <= at]
        assert got[pid] == (max(earlier) if earlier else None)


@pytest.mark.parametrize("width", [0.5, 3, 1000])
def test_medians(spark, width):
    rnd = random.Random(6)
    rows = [(rnd.choice(["x", "y", None]), rnd.choice([None, -4.0, 1.0, 2.5, 2.5, 7.0, 9.0])) for _ in range(99)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 8.0), ("none", None)]
    found = medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", width).collect()
    expected = {}
    for g in {g for g, _ in rows} - {"none"}:
        vals = sorted(v for h, v in rows if h == g and v is not None)
        expected[g] = (vals[(len(vals) - 1) // 2], vals[len(vals) // 2])
    assert {r.g: (r.lower, r.upper) for r in found} == expected


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randint(1, 40), rnd.randint(1, 60)) for _ in range(70)] + [(41, 61), (42, 62), (42, 61)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for o, p in pairs:
        parent[find(("o", o))] = find(("p", p))
    groups = {}
    for _, p in pairs:
        groups.setdefault(find(("p", p)), set()).add(p)
    df = spark.createDataFrame(pairs, "order_id bigint, product_id bigint")
    got = {r.product_id: (r.component_id, r.component_size) for r in bipartite_components(df, "order_id", "product_id").collect()}
    for members in groups.values():
        for p in members:
            assert got[p] == (min(members), len(members))


def test_pair_counts_match_brute_force(spark):
    rnd = random.Random(8)
    lines = [(rnd.randint(1, 30), rnd.randint(1, 8)) for _ in range(150)]
    baskets = {}
    for o, p in lines:
        baskets.setdefault(o, set()).add(p)
    expected = {}
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    expected = sorted((a, b, n) for (a, b), n in expected.items() if n >= 3)
    df = spark.createDataFrame(lines, "order_id bigint, product_id bigint").distinct()
    assert sorted(tuple(r) for r in pair_counts(df, 3).collect()) == expected
