"""Vector codes against plain Lloyd rounds over all pairs."""

import numpy as np
import pytest

from tableflow.llm import vector_codes as codes


def plain_nearest(points, entries):
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)


@pytest.mark.parametrize("spread", [3, 40, 2**24])
@pytest.mark.parametrize("n,size", [(1, 1), (5, 3), (300, 17), (3000, 256)])
def test_trees_find_the_nearest_entries(n, size, spread):
    rng = np.random.default_rng(n + spread)
    middle = rng.integers(-spread, spread, (20, 6))
    points = middle[rng.integers(0, 20, n)] + rng.integers(-spread // 9 - 1, spread // 9 + 2, (n, 6))
    entries = points[rng.integers(0, n, size)]  # with ties and repeated entries
    tree = codes.Tree(points[codes.Tree.order(points, codes.LEAF)], codes.LEAF)
    want = plain_nearest(tree.points, entries)
    assert (codes.entry_numbers(tree, entries) == want).all()
    sums, counts = codes.entry_sums(tree, entries)
    assert (counts == np.bincount(want, minlength=size)).all()
    assert (sums == [tree.points[want == e].sum(axis=0) for e in range(size)]).all()


def test_whole_nodes_are_assigned_at_once():
    rng = np.random.default_rng(1)
    entries = rng.integers(-10_000, 10_000, (8, 8))
    points = entries[rng.integers(0, 8, 4000)] + rng.integers(-20, 20, (4000, 8))
    tree = codes.Tree(points[codes.Tree.order(points, codes.LEAF)], codes.LEAF)
    assert len(codes.nearest(tree, entries)[1]) < 2000


def plain_codes(rows, size, rounds):
    whole = np.array([[np.floor(1024 * np.float64(np.float32(x))) for x in v] for _, v in rows], np.int64)
    out, error, books = [], 0, []
    for part in np.split(whole, 4, axis=1):
        book = part[:size].copy()
        for _ in range(rounds):
            found = plain_nearest(part, book)
            for e in set(found.tolist()):
                book[e] = part[found == e].sum(axis=0) // (found == e).sum()
        found = plain_nearest(part, book)
        out.append(found)
        error = error + ((part - book[found]) ** 2).sum(axis=1)
        books.append(book)
    return {r[0]: (tuple(c), e) for r, c, e in zip(rows, np.stack(out, axis=1).tolist(), error.tolist())}, np.stack(books)


def test_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.normal(size=8).astype(np.float32)]) for i in range(700)]
    odd = [(-1, None), (-2, [None] * 8), (-3, [float("nan")] * 8), (-4, [float("-inf")] * 8), (900, [1.0] * 4), (901, [])]
    table = spark.createDataFrame([(i, v, str(i), 0) for i, v in rows + odd], "vec_id bigint, embedding array<float>, row string, codes int")
    coded, books = codes.compress_vectors(table.repartition(3), entries=20)
    assert coded.columns == ["vec_id", "embedding", "row", "codes", "code_error"]
    want, want_books = plain_codes(rows, 20, 4)
    assert (books == want_books).all()
    assert {r.vec_id: (tuple(r.codes), r.code_error) for r in coded.collect()} == want
    empty, none = codes.compress_vectors(table.where("vec_id < 0"))
    assert empty.count() == 0 and none.size == 0
