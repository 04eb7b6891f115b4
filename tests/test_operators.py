"""Relational operators over small rows built here, odd rows included."""

import pytest
from collections import Counter

from pyspark.sql import functions as F

from tableflow.operators import aggregates, columns, joins, rows, sets, windows



@pytest.fixture(autouse=True)
def salted_joins(monkeypatch):
    """Exercise the salted join plans even on these small inputs."""
    from tableflow.operators import joins as joins_module

    monkeypatch.setattr(joins_module, "ROWS_PER_SALT", 2)

def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, "a")], "id int, name string")
    assert columns.rename_columns(df, {"name": "n", "missing": "x"}).columns == ["id", "n"]
    assert columns.drop_columns(df, ["name", "phone"]).columns == ["id"]
    assert columns.add_constant(df, "src", "hr").first()["src"] == "hr"
    assert columns.rename_all(df, ["a", "b"]).columns == ["a", "b"]
    out = columns.select_aliased(df, {"x": F.col("id") * 2, "y": "name"})
    assert out.first().asDict() == {"x": 2, "y": "a"}


def test_filter_drops_null(spark):
    df = spark.createDataFrame([(21,), (22,), (None,), (31,)], "age int")
    assert [r[0] for r in rows.filter_rows(df, "age > 30").collect()] == [31]
    assert sorted(r[0] for r in rows.filter_rows(df, F.col("age") < 22).collect()) == [21]


def test_repeatable_sample_ignores_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = rows.sample_rows(df.repartition(3), 0.5, seed=7, repeatable=True)
    b = rows.sample_rows(df.repartition(11), 0.5, seed=7, repeatable=True)
    assert bag(a) == bag(b)
    n = a.count()
    assert abs(n - 2500) < 4 * (5000 * 0.25) ** 0.5


def test_bernoulli_sample_size(spark):
    df = spark.range(20000)
    n = rows.sample_rows(df, 0.5).count()
    assert abs(n - 10000) < 4 * (20000 * 0.25) ** 0.5


def test_sorts_and_top_k(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 9), (4, 5)], "id int, u int")
    assert [r.u for r in rows.sort_desc(df, "u").collect()] == [9, 5, 5, None]
    assert [r.u for r in rows.sort_asc(df, "u").collect()] == [None, 5, 5, 9]
    top = rows.take_rows(df, 2, F.col("u").desc_nulls_last(), F.col("id"))
    assert [r.id for r in top.collect()] == [3, 1]
    assert rows.first_row(df.limit(0), "id").count() == 0


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 2, "new"), (2, 1, "only"), (2, 1, "only")], "k int, v int, s string")
    assert bag(rows.latest_per_key(df, ["k"], "v")) == Counter({(1, 2, "new"): 1, (2, 1, "only"): 1})


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_latest_where_repeated_is_latest_per_key(spark, monkeypatch, words):
    """Also for null keys, and where keys share the few marks there are."""
    monkeypatch.setattr(rows, "MARK_WORDS", words)
    monkeypatch.setattr(rows, "KEYS_PER_TASK", 100)
    once = [(k, f"s{k % 3}", 1, "only") for k in range(500)]
    again = [(k, f"s{k % 3}", v, f"v{v}") for k in range(0, 500, 7) for v in (0, 2)]
    nulls = [(None, "s", 1, "a"), (None, "s", 2, "b"), (None, None, None, "c"), (7, None, 3, "d")]
    df = spark.createDataFrame(once + again + nulls, "k int, s string, v int, x string")
    want = bag(rows.latest_per_key(df, ["k", "s"], "v"))
    assert sum(want.values()) == 503 and bag(rows.latest_where_repeated(df, ["k", "s"], "v")) == want


def test_set_operations_duplicates_and_nulls(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    right = spark.createDataFrame([(2,), (None,)], "w int")
    assert bag(sets.except_distinct(left, right)) == Counter({(1,): 1})
    assert bag(sets.subtract_rows(left, right)) == Counter({(1,): 2})
    assert bag(sets.intersect_distinct(left, right)) == Counter({(2,): 1, (None,): 1})
    u = sets.union_all(left, right)
    assert u.columns == ["v"] and u.count() == 7


def test_pair_join_null_keys_match(spark):
    left = spark.createDataFrame([(1, "a"), (None, "n"), (3, "x")], "k int, v string")
    right = spark.createDataFrame([(1, 10.0), (1, 11.0), (None, 0.5)], "k int, w double")
    got = bag(joins.pair_join(left, right, "k"))
    assert got == Counter({(1, "a", 10.0): 1, (1, "a", 11.0): 1, (None, "n", 0.5): 1})
    assert bag(joins.join_left_outer(left, right, "k"))[(3, "x", None)] == 1
    assert joins.join_right_outer(left, right, "k").count() == 3


def test_sql_joins_never_match_null(spark):
    s = spark.createDataFrame([(1, 1), (2, None), (3, 9)], "emp int, dept int")
    d = spark.createDataFrame([(1, "A"), (5, "E")], "dept int, name string")
    full = bag(joins.join_full_outer(s, d, "dept"))
    assert full == Counter({(1, 1, "A"): 1, (None, 2, None): 1, (9, 3, None): 1, (5, None, "E"): 1})
    both = joins.join_on(s, d, "dept", "dept")
    assert both.columns == ["emp", "dept", "dept_right", "name"] and both.count() == 1


def test_cogroup_empty_lists_and_nulls(spark):
    sales = spark.createDataFrame([(1, 100), (1, 101), (None, 102)], "p int, t int")
    prices = spark.createDataFrame([(1, None), (2, 3.5)], "p int, price double")
    got = {r.p: (sorted(r.ts), r.prices) for r in joins.cogroup(sales, prices, "p", "t", "price", "ts", "prices").collect()}
    assert got == {1: ([100, 101], [None]), 2: ([], [3.5]), None: ([102], [])}


def test_grid_checks_size(spark):
    cats = spark.createDataFrame([("a",), (None,)], "c string")
    depts = spark.createDataFrame([(1,), (2,), (3,)], "d int")
    assert joins.grid(cats, depts).count() == 6
    try:
        joins.grid(cats, depts, max_rows=2)
    except ValueError:
        pass
    else:
        raise AssertionError("grid accepted an oversized side")


def test_group_by_key_keeps_nulls(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None), (2, None)], "k int, v double")
    got = {r.k: sorted(r.vs, key=lambda x: (x is None, x)) for r in aggregates.group_by_key(df, "k", "v", "vs").collect()}
    assert got == {1: [2.0, None], 2: [None]}


def test_collect_by_group_drops_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, None)], "k int, v string")
    got = {r.k: r.vs for r in aggregates.collect_by_group(df, ["k"], "v", "vs").collect()}
    assert got == {1: ["a"], 2: []}


def test_pivot_sum_other_and_null_categories(spark):
    df = spark.createDataFrame([(1, "web", 2), (1, "web", None), (1, "fax", 5), (2, None, 3)], "p int, c string, u int")
    got = {r.p: (r.web, r.store) for r in aggregates.pivot_sum(df, "p", "c", ["web", "store"], "u").collect()}
    assert got == {1: (2, None), 2: (None, None)}


def test_reduce_and_fold(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a "), (3, "c")], "id int, name string")
    assert tuple(aggregates.reduce_rows(df, "id", "name", "id").first()) == (6, "a bc")
    empty = df.limit(0)
    assert tuple(aggregates.reduce_rows(empty, "id", "name", "id").first()) == (None, None)
    assert tuple(aggregates.fold_rows(empty, "id", "name", "id").first()) == (0, "")


def test_concat_by_key_orders_across_buckets(spark):
    data = [(1, i, f"n{i}") for i in range(0, 50)] + [(None, 7, "x"), (2, 1, None)]
    df = spark.createDataFrame(data, "k int, o long, v string").repartition(5)
    got = {r.k: r.names for r in aggregates.concat_by_key(df, "k", "v", "o", bucket_width=8).collect()}
    assert got[1] == "".join(f"n{i}" for i in range(50))
    assert got[None] == "x" and got[2] is None


def test_count_sum_mean_independent_of_split(spark):
    df = spark.createDataFrame([(1,), (None,), (4,)], "u int")
    for parts in (1, 3):
        assert tuple(aggregates.count_sum_mean(df.repartition(parts), "u").first()) == (2, 5, 2.5)
    assert tuple(aggregates.count_sum_mean(df.limit(0), "u").first()) == (0, None, None)


def test_describe_column(spark):
    df = spark.createDataFrame([(1,), (3,), (None,)], "u int")
    got = {r.summary: r.value for r in aggregates.describe_column(df, "u").collect()}
    assert got["count"] == 2.0 and got["mean"] == 2.0 and got["min"] == 1.0 and got["max"] == 3.0
    assert abs(got["stddev"] - 2 ** 0.5) < 1e-12
    one = {r.summary: r.value for r in aggregates.describe_column(df.limit(1), "u").collect()}
    assert one["stddev"] is None


def test_heavy_hitters_bounded(spark):
    df = spark.createDataFrame([(1,)] * 6 + [(2,)] * 3 + [(None,)], "p int")
    got = {r.p: (r["count"], r.share) for r in aggregates.heavy_hitters(df, "p", 0.3).collect()}
    assert got == {1: (6, 0.6), 2: (3, 0.3)}


def test_window_sum_ties_and_partition_total(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 1, 2), (1, 2, None), (None, 1, 4)], "c int, t int, u int")
    run = bag(windows.window_sum(df, ["c"], ["t"], "u", "s"))
    assert run == Counter({(1, 1, 5, 7): 1, (1, 1, 2, 7): 1, (1, 2, None, 7): 1, (None, 1, 4, 4): 1})
    tot = bag(windows.partition_total(df, ["c"], "u", "s"))
    assert tot == Counter({(1, 1, 5, 7): 1, (1, 1, 2, 7): 1, (1, 2, None, 7): 1, (None, 1, 4, 4): 1})


def test_running_sum_matches_single_window(spark):
    import datetime as dt

    base = dt.datetime(2026, 1, 1)
    data = []
    for i in range(300):
        cust = None if i % 37 == 0 else i % 4
        units = None if i % 11 == 0 else i % 7
        data.append((i, cust, base + dt.timedelta(hours=(i * 7) % 200), units))
    data.append((999, 1, base, 3))
    df = spark.createDataFrame(data, "id int, c int, ts timestamp, u int")
    fast = bag(windows.running_sum(df, "c", "ts", "u", "r"))
    plain = bag(windows.window_sum(df, ["c"], ["ts"], "u", "r"))
    assert fast == plain


def test_skew_safe_outer_joins_match_spark(spark):
    left = spark.createDataFrame([(1, "a")] * 50 + [(2, "b"), (None, "n"), (7, "x")], "k int, v string")
    right = spark.createDataFrame([(1, 1.0), (3, 3.0), (None, 9.0)], "k int, w double")
    want_right = bag(left.join(right, "k", "right").select("k", "v", "w"))
    assert bag(joins.preserve_right(left, right, "k")) == want_right
    want_full = bag(left.join(right, "k", "full").select("k", "v", "w"))
    assert bag(joins.full_outer(left, right, "k")) == want_full


def test_self_join_pairs(spark):
    df = spark.createDataFrame([(1, "a@x"), (2, "a@x"), (3, "b@x")], "id int, email string")
    pairs = joins.join_self(df, "email").filter(F.col("a.id") < F.col("b.id")).select("a.email", "a.id", "b.id")
    assert bag(pairs) == Counter({("a@x", 1, 2): 1})


def test_skew_join_matches_plain_join(spark):
    fact = spark.createDataFrame(
        [(1, i) for i in range(200)] + [(2, 1), (3, 2), (None, 3), (None, 4), (9, 5)], "k int, t int"
    )
    dim = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (3, "c"), (None, "n")], "k int, name string")
    for how in ("inner", "left"):
        want = bag(fact.join(dim, "k", how).select("k", "t", "name"))
        assert bag(joins.skew_join(fact, dim, "k", how)) == want
        assert bag(joins.skew_join(fact, dim, "k", how, rows_per_salt=7)) == want
        assert bag(joins.skew_join(fact, dim, "k", how, rows_per_salt=1, hot_source=dim)) == want
    assert bag(joins.hot_keys(fact, "k", 30)) == Counter({(1, 7): 1})


def test_aggregate_with_functions_matches_builtin(spark):
    import pandas as pd

    df = spark.createDataFrame([(i if i % 5 else None,) for i in range(100)], "u int")

    def seq(state, batch: pd.DataFrame):
        u = batch["u"].dropna()
        return (state[0] + int(u.count()), state[1] + int(u.sum()))

    for parts in (1, 4, 9):
        got = aggregates.aggregate_with(df.repartition(parts), (0, 0), seq, lambda a, b: (a[0] + b[0], a[1] + b[1]), "n bigint, total bigint")
        assert tuple(got.first()) == tuple(aggregates.count_sum_mean(df, "u").select("n", "total").first())


def test_window_collect_attaches_partition_list(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (1, "b"), (2, None)], "k int, v string")
    got = {(r.k, r.v): sorted(r.vs) for r in windows.window_collect(df, ["k"], "v", "vs").collect()}
    assert got == {(1, "a"): ["a", "b"], (1, None): ["a", "b"], (1, "b"): ["a", "b"], (2, None): []}
    assert columns.select_columns(df, "v", "k").columns == ["v", "k"]


@pytest.mark.parametrize("size", [1, 3, 7, 1000])
def test_chunks_hold_exactly_the_group(spark, size):
    """Also for a hot key, a null key, null values and repeated rows."""
    rows = [(1, i % 400) for i in range(900)] + [(2, None), (2, None), (None, 5), (None, 6), (None, 6), (None, None)]
    lists = aggregates.collect_in_chunks(spark.createDataFrame(rows, "k int, v int"), "k", "v", "vs", size).collect()
    assert all(0 < len(r.vs) <= size for r in lists)
    assert Counter((r.k, v) for r in lists for v in r.vs) == Counter(rows)
    for key in (1, 2, None):
        chunks = sorted(r.chunk for r in lists if r.k == key)
        assert chunks == list(range(len(chunks)))


def test_departments_come_in_chunks(spark):
    from tableflow.plans import hr

    departments = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "dept_id bigint, dept_name string")
    staff = [(1, "x"), (1, "y"), (1, "x"), (2, None), (None, "z"), (9, "q")]
    found = hr.department_roster_chunks(departments, spark.createDataFrame(staff, "dept_id bigint, first_name string"), 2).collect()
    assert sorted((r.id, r.name, r.chunk, len(r.employee_names)) for r in found) == [(1, "A", 0, 2), (1, "A", 1, 1)]
    assert Counter(n for r in found for n in r.employee_names) == Counter("xxy")
