"""Property tests: set operations and salted joins against Python models."""

import pytest
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tableflow.operators import joins, sets

values = st.lists(st.one_of(st.none(), st.integers(0, 4)), max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])



@pytest.fixture(autouse=True)
def salted_joins(monkeypatch):
    """Exercise the salted join plans even on these small inputs."""
    from tableflow.operators import joins as joins_module

    monkeypatch.setattr(joins_module, "ROWS_PER_SALT", 2)

def frame(spark, xs, name="v"):
    return spark.createDataFrame([(x,) for x in xs], f"{name} int")


def bag(df):
    return Counter(r[0] for r in df.collect())


@SETTINGS
@given(left=values, right=values)
def test_set_operations_match_counter_model(spark, left, right):
    lf, rf = frame(spark, left), frame(spark, right, "w")
    lc, rc = Counter(left), Counter(right)
    assert bag(sets.union_all(lf, rf)) == lc + rc
    assert bag(sets.intersect_distinct(lf, rf)) == Counter({k: 1 for k in lc if k in rc})
    assert bag(sets.except_distinct(lf, rf)) == Counter({k: 1 for k in lc if k not in rc})
    assert bag(sets.subtract_rows(lf, rf)) == Counter({k: n for k, n in lc.items() if k not in rc})


@SETTINGS
@given(
    fact=st.lists(st.one_of(st.none(), st.integers(0, 3)), max_size=40),
    dim=st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=8),
    most=st.sampled_from([1, 3, 100]),
)
def test_skew_join_matches_model(spark, fact, dim, most):
    f = spark.createDataFrame([(k, i) for i, k in enumerate(fact)], "k int, i int")
    d = spark.createDataFrame([(k, j) for j, k in enumerate(dim)], "k int, j int")
    inner = Counter((k, i, j) for i, k in enumerate(fact) for j, m in enumerate(dim) if k is not None and k == m)
    unmatched = Counter(
        (k, i, None) for i, k in enumerate(fact) if k is None or not any(k == m for m in dim)
    )
    got_inner = Counter(tuple(r) for r in joins.skew_join(f, d, "k", "inner", rows_per_salt=most).collect())
    got_left = Counter(tuple(r) for r in joins.skew_join(f, d, "k", "left", rows_per_salt=most).collect())
    assert got_inner == inner
    assert got_left == inner + unmatched
