"""Column functions and caller-supplied mappings."""

import pytest
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from tableflow.functions import mapping, scalar



@pytest.fixture(autouse=True)
def salted_joins(monkeypatch):
    """Exercise the salted join plans even on these small inputs."""
    from tableflow.operators import joins as joins_module

    monkeypatch.setattr(joins_module, "ROWS_PER_SALT", 2)

def test_multiply_as_numbers_never_fails(spark):
    df = spark.createDataFrame([("3", "10.99"), ("x", "1.0"), (None, "2"), ("2", "1e2")], "u string, p string")
    got = [r[0] for r in df.select(scalar.multiply_as_numbers("u", "p")).collect()]
    assert got == [3 * 10.99, None, None, 200.0]


def test_case_and_concat(spark):
    df = spark.createDataFrame([("łukasz ", "Ørsted"), (None, "x")], "f string, l string")
    r = df.select(scalar.upper_case("f"), scalar.lower_case("l"), scalar.concat_strings("f", "l")).collect()
    assert tuple(r[0]) == ("ŁUKASZ ", "ørsted", "łukasz Ørsted")
    assert tuple(r[1]) == (None, "x", None)


def test_widened_product_does_not_overflow(spark):
    df = spark.createDataFrame([(2_000_000_000,)], "s int")
    assert df.select(scalar.widened_product("s", 2)).first()[0] == 4_000_000_000


def test_explode_array_edge_cases(spark):
    df = spark.createDataFrame([(1, ["a", "a"]), (2, []), (3, None), (4, [None])], "id int, tags array<string>")
    got = Counter((r.id, r.tag) for r in scalar.explode_array(df, "tags", "tag").collect())
    assert got == Counter({(1, "a"): 2, (4, None): 1})


def test_map_rows_expression_and_callable_agree(spark):
    df = spark.createDataFrame([(1, 10, "pm"), (2, None, None)], "id int, s int, p string")
    expr = mapping.map_rows(df, {"id": F.col("id"), "s2": scalar.widened_product("s", 2)})

    def doubled(b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": b["id"], "s2": b["s"].astype("Int64") * 2})

    call = mapping.map_rows(df, doubled, "id int, s2 bigint")
    assert Counter(map(tuple, expr.collect())) == Counter(map(tuple, call.collect()))


def test_flat_map_and_filter_callables(spark):
    df = spark.createDataFrame([(1, "Ann"), (2, None)], "id int, n string")
    variants = [{"id": F.col("id"), "v": F.lit("as_is"), "n": F.col("n")}, {"id": F.col("id"), "v": F.lit("lower"), "n": F.lower("n")}]
    out = mapping.flat_map_rows(df, variants)
    assert out.count() == 4 and out.filter(F.col("n").isNull()).count() == 2

    def two_each(b: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([b.assign(v="a"), b.assign(v="b")])

    assert mapping.flat_map_rows(df, two_each, "id int, n string, v string").count() == 4
    kept = mapping.filter_rows(df, lambda b: b["n"].str.startswith("A"))
    assert [r.id for r in kept.collect()] == [1]


def test_money_sum_ignores_row_order(spark):
    amounts = [0.1 * (i % 7) + 1e6 * (i % 3) + 0.01 for i in range(2000)]
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    totals = {df.repartition(n).agg(scalar.money_sum("a")).first()[0] for n in (1, 3, 17, 64)}
    assert len(totals) == 1
    assert abs(totals.pop() - sum(amounts)) < 1e-6
    assert spark.createDataFrame([(None,)], "a double").agg(scalar.money_sum("a")).first()[0] is None


def test_utc_day_and_hour_ignore_session_zone(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(scalar.utc_date("t").cast("string"), F.unix_micros(scalar.utc_hour("t"))).first()
            assert r[0] == "2026-03-01"
            assert r[1] == int(dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_row_hash_skips_maps_and_is_stable(spark):
    from tableflow.functions.hashing import row_hash
    from tableflow.operators import joins, rows

    df = spark.createDataFrame([(1, {"a": 1}, [1]), (1, {"b": 2}, [2])], "k int, m map<string,int>, xs array<int>")
    a = sorted(r[0] for r in df.select(row_hash(df)).collect())
    b = sorted(r[0] for r in df.repartition(3).select(row_hash(df)).collect())
    assert a == b and a[0] != a[1]
    assert rows.sample_rows(df, 0.5, seed=1, repeatable=True).count() <= 2
    dim = spark.createDataFrame([(1, "x")], "k int, name string")
    assert joins.skew_join(df, dim, "k", "inner", rows_per_salt=1).count() == 2
