"""Readers: landed JSON and CSV files, line tables, JDBC and remote options."""

import os
from collections import Counter

import pytest

from tableflow.sources import files, remote

# Made-up landed employee lines covering the kinds of dirt a feed can hold.
JSON_LINES = [
    '{"id": 1, "first_name": "Ann", "age": 31, "salary": 5}',
    '{"id": 3000000000, "first_name": "B\\u0141", "age": 40}',
    '{"age": "33", "salary": "$52,000", "id": 4, "nickname": "x", "address": {"a": 1}, "skills": ["a"]}',
    '{"id": 5, "first_name": " Dee ", "age": null}',
    '{"id": 6, "first_name": "Eve", "age": 35',
    "   ",
    "",
    '{"id": 7.5, "age": 36}',
    '{"id": 1, "first_name": "Ann", "age": 31, "salary": 5}',
]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def json_landing(scratch):
    d = os.path.join(scratch, "landing", "f1")
    os.makedirs(d)
    with open(os.path.join(d, "employees.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(JSON_LINES) + "\n")
    return os.path.join(scratch, "landing")


def test_json_declared_schema(spark, json_landing):
    df = files.read_json_lines(spark, json_landing, files.EMPLOYEE_SCHEMA)
    got = bag(df.select("id", "first_name", "age", "salary"))
    assert got == Counter(
        {
            (1, "Ann", 31, 5): 2,
            (None, "BŁ", 40, None): 1,
            (4, None, None, None): 1,
            (5, " Dee ", None, None): 1,
            (None, None, None, None): 1,
            (None, None, 36, None): 1,
        }
    )


def test_inferred_json_sorted(spark, json_landing):
    cols = files.read_json_lines(spark, json_landing).columns
    assert cols == sorted(cols)


def test_csv_text_and_typed(spark, scratch):
    d = os.path.join(scratch, "csv", "file=one")
    os.makedirs(d)
    # Made-up staff export with quoting, padding and bad values.
    text = (
        "id,first_name,last_name,Age,email,position,salary\n"
        '1, Ann ,"Holm, Jr.", 22 ,a@x,"Lead ""Ops"" Engineer",100\n'
        "5000000000,Bo,Lee,unknown,,Analyst,\n"
        "3,Cy,Ng,,c@x,Engineer,7\n"
    )
    with open(os.path.join(d, "part.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    root = os.path.join(scratch, "csv")
    raw = files.read_csv(spark, root)
    assert raw.columns == ["id", "first_name", "last_name", "Age", "email", "position", "salary"]
    assert bag(raw)[("1", " Ann ", "Holm, Jr.", " 22 ", "a@x", 'Lead "Ops" Engineer', "100")] == 1
    typed = files.read_csv_typed(spark, root, {"id": "bigint", "Age": "int", "salary": "bigint"})
    got = {r.id: (r.Age, r.salary, r.email) for r in typed.collect()}
    assert got == {1: (22, 100, "a@x"), 5000000000: (None, None, None), 3: (None, 7, "c@x")}


def test_remote_options():
    opts = remote.remote_options("s3a://bucket/landing", "AK", "SK", endpoint="http://minio:9000", path_style_access=True)
    assert opts["fs.s3a.bucket.bucket.access.key"] == "AK"
    assert opts["fs.s3a.bucket.bucket.endpoint"] == "http://minio:9000"
    assert remote.remote_options("hdfs://nn/x") == {} and remote.remote_options("/tmp/x") == {}
    with pytest.raises(ValueError):
        remote.remote_options("ftp://host/x")


ODD_LINES = [  # made up: what a strict reader makes of them is (reason, id, first_name)
    ('{"id":1,"first_name":"A"}', None, 1, "A"),
    ('{"id":2} trailing', "malformed", None, None),
    ("{'id': 4}", "malformed", None, None),
    ('{"id":5}{"id":6}', "malformed", None, None),
    ('{"id":5},{"id":6}', "malformed", None, None),
    ('{"id":5}]', "malformed", None, None),
    ("[1]", "malformed", None, None),
    ("null", "malformed", None, None),
    ('{"id":NaN}', "malformed", None, None),
    ('{"id":7,"first_name":12}', "mistyped", 7, None),
    ('{"id":"7","first_name":"B"}', "mistyped", None, "B"),
    ('{"id":3000000000,"first_name":"C"}', "mistyped", None, "C"),
    ('{"id":1.0}', "mistyped", None, None),
    ('{"id":8,"id":9}', None, 9, None),
    ('{"id":null,"extra":{"a":1,"a":2}}', None, None, None),
    ("  {}  ", None, None, None),
]
