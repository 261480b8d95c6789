"""Latest-delivery merges: laws checked against a brute-force Python merge."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from spokes.operators.versions import latest_by_key, merge_deliveries

COLS = "k string, a string, b string, v timestamp"


def _brute(base, deliveries):
    """Python statement of the merge rule."""
    latest = {}
    for row in deliveries:
        k = row[0]
        if k not in latest or row[3] > latest[k][3]:
            latest[k] = row
    kept = {r for r in base if r[0] not in latest}
    return sorted(kept | set(latest.values()), key=repr)


def _random_rows(seed):
    rnd = random.Random(seed)
    t0 = dt.datetime(2021, 1, 1)
    base = [(rnd.choice(["k1", "k2", "k3", "k4", None]), rnd.choice(["x", "y", None]), "b", None) for _ in range(40)]
    deliveries = []
    for _ in range(25):
        k = rnd.choice(["k1", "k2", "k5", "k6"])
        v = t0 + dt.timedelta(hours=rnd.randrange(10))
        deliveries.append((k, f"{k}-{v.hour}", "late", v))
    # Deliveries sharing key and version are exact repeats.
    canon = {}
    deliveries = [canon.setdefault((d[0], d[3]), d) for d in deliveries]
    return base, deliveries + deliveries[:5]


def _collect(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_matches_brute_force(spark):
    for seed in range(3):
        base, deliveries = _random_rows(seed)
        b = spark.createDataFrame(base, COLS)
        d = spark.createDataFrame(deliveries, COLS)
        assert _collect(merge_deliveries(b, d, "k", "v")) == _brute(base, deliveries)


def test_merge_is_idempotent_and_order_free(spark):
    base, deliveries = _random_rows(7)
    b = spark.createDataFrame(base, COLS)
    d = spark.createDataFrame(deliveries, COLS)
    once = merge_deliveries(b, d, "k", "v")
    twice = merge_deliveries(once, d, "k", "v")
    assert _collect(once) == _collect(twice)
    first, second = deliveries[::2], deliveries[1::2]
    staged = merge_deliveries(
        merge_deliveries(b, spark.createDataFrame(second, COLS), "k", "v"), spark.createDataFrame(first, COLS), "k", "v"
    )
    assert _collect(staged) == _collect(once)


def test_latest_by_key_one_row_per_versioned_key(spark):
    _, deliveries = _random_rows(3)
    out = latest_by_key(spark.createDataFrame(deliveries, COLS), "k", "v")
    keys = [r["k"] for r in out.collect()]
    assert len(keys) == len(set(keys))

KEYS = st.sampled_from(["a", "b", "c", None])
BASE_ROW = st.tuples(KEYS, st.sampled_from(["x", "y", None]), st.just("b"), st.none())
HOURS = st.integers(min_value=0, max_value=5)


@settings(max_examples=8, deadline=None)
@given(base=st.lists(BASE_ROW, max_size=12), late=st.lists(st.tuples(st.sampled_from(["a", "c", "d"]), HOURS), max_size=10))
def test_merge_rule_holds_for_generated_rows(spark, base, late):
    t0 = dt.datetime(2021, 1, 1)
    deliveries = sorted({(k, f"{k}{h}", "late", t0 + dt.timedelta(hours=h)) for k, h in late})
    b = spark.createDataFrame(base, COLS)
    d = spark.createDataFrame(deliveries, COLS)
    assert _collect(merge_deliveries(b, d, "k", "v")) == _brute(base, deliveries)
