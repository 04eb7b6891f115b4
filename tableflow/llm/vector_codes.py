"""Compression of vectors to one byte or so for each part of them.

A vector is cut into parts of equal length, and each part becomes the number
of the nearest entry in a codebook of its own.  The codebooks come from Lloyd's
algorithm: assign all parts, move every entry to the mean of its parts, repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.storage import materialize

#: Vectors that share a tree, and the most points in a leaf.
BLOCK, LEAF = 8192, 128
#: Distances are computed for about so many pairs of a leaf and an entry at once.
CHUNK = 2048


class Tree:
    """A balanced tree over integer points: nodes of level ``l`` are the
    ``2**l`` equal runs of the points in tree order, each with its bounding
    box, its sum and its size."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.points, n = points, len(points)
        self.depth = max(0, (n // leaf).bit_length() - 1)
        self.edges = [(np.arange(2**at + 1) * n) >> at for at in range(self.depth + 1)]
        start = self.edges[-1][:-1]
        low, high, total = (f.reduceat(points, start, axis=0) for f in (np.minimum, np.maximum, np.add))
        self.levels = [(low, high, total)]
        for _ in range(self.depth):  # a node's values follow from those of its halves
            low, high, total = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), total[::2] + total[1::2]
            self.levels.insert(0, (low, high, total))

    @staticmethod
    def order(points: np.ndarray, leaf: int) -> np.ndarray:
        """Tree order: each node is halved along the widest side of its box."""
        n = len(points)
        order = np.arange(n)
        for at in range(max(0, (n // leaf).bit_length() - 1)):
            edges = (np.arange(2**at + 1) * n) >> at
            now = points[order]
            width = np.maximum.reduceat(now, edges[:-1], axis=0) - np.minimum.reduceat(now, edges[:-1], axis=0)
            node = np.repeat(np.arange(2**at), np.diff(edges))
            order = order[np.lexsort((now[np.arange(n), width.argmax(axis=1)[node]], node))]
        return order


def _starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))


def _in_reach(low: np.ndarray, high: np.ndarray, low_e: np.ndarray, high_e: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Which pairs of boxes may hold a nearest entry: those not farther apart
    than the farthest corners of another pair of the same node."""
    near = np.maximum(0, np.maximum(low_e - high, low - high_e))
    far = np.maximum(high_e - low, high - low_e)
    start = _starts(node)
    bound = np.minimum.reduceat((far * far).sum(axis=1), start)
    return (near * near).sum(axis=1) <= np.repeat(bound, np.diff(np.append(start, len(node))))


def _rivals(low: np.ndarray, high: np.ndarray, entry: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Which entries are not beaten everywhere in the node's box by the one
    nearest to its middle."""
    start = _starts(node)
    size = np.diff(np.append(start, len(node)))
    off = ((2 * entry - low - high) ** 2).sum(axis=1)
    first = np.flatnonzero(off == np.repeat(np.minimum.reduceat(off, start), size))
    best = entry[np.repeat(first[_starts(node[first])], size)]
    toward = 2 * (entry - best)
    most = np.maximum(low * toward, high * toward).sum(axis=1)
    return most + (best * best).sum(axis=1) - (entry * entry).sum(axis=1) >= 0


def _products(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Integer products of all points and entries.  Floating-point numbers hold
    integers below ``2**53`` exactly, and multiply much faster."""
    most = int(max(abs(points.min()), points.max())) * int(max(abs(entries.min()), entries.max())) * points.shape[1]
    if most < 2**53:
        return (points.astype(np.float64) @ entries.T.astype(np.float64)).astype(np.int64)
    return points @ entries.T


def nearest(tree: Tree, entries: np.ndarray) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """The nearest entry of all points of a tree, the lowest of equally near.

    Returns whole nodes with one entry each, as (level, nodes, entries), and the
    other points with theirs.  Both trees are descended together, and pairs out
    of reach are dropped.
    """
    order = Tree.order(entries, 1)
    book = Tree(entries[order], 1)
    node, part, at, at_e = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    single, whole = False, []
    while True:
        low, high, _ = (x[node] for x in tree.levels[at])
        if single:
            entry = entries[part]
            keep = _in_reach(low, high, entry, entry, node)
            keep[keep] = _rivals(low[keep], high[keep], entry[keep], node[keep])
        else:
            keep = _in_reach(low, high, book.levels[at_e][0][part], book.levels[at_e][1][part], node)
        node, part = node[keep], part[keep]
        if single:
            start = _starts(node)
            alone = start[np.diff(np.append(start, len(node))) == 1]
            whole.append((at, node[alone], part[alone]))
            node, part = np.delete(node, alone), np.delete(part, alone)
            if not len(node) or at == tree.depth:
                break
        for _ in range(2):  # entries first, so that large nodes can be settled
            if at_e < book.depth:
                node, part, at_e = np.repeat(node, 2), (2 * part[:, None] + [0, 1]).ravel(), at_e + 1
            elif not single:
                first, size = book.edges[-1][part], np.diff(book.edges[-1])[part]
                inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                node, part, single = np.repeat(node, size), order[np.repeat(first, size) + inside], True
        if at < tree.depth:
            node, part, at = np.concatenate([2 * node, 2 * node + 1]), np.tile(part, 2), at + 1
        by = np.lexsort((part, node))
        node, part = node[by], part[by]
    points, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    start = np.append(_starts(node), len(node)) if len(node) else np.zeros(1, np.int64)
    first, last = tree.edges[-1][:-1], tree.edges[-1][1:]
    squares, a = (entries * entries).sum(axis=1), 0
    while a < len(start) - 1:  # some neighbouring leaves and the entries in their reach
        b = max(a + 1, int(np.searchsorted(start, start[a] + CHUNK, "right")) - 1)
        near, leaves = np.unique(part[start[a] : start[b]]), node[start[a:b]]
        member = np.concatenate([np.arange(i, j) for i, j in zip(first[leaves].tolist(), last[leaves].tolist())])
        away = squares[near] - 2 * _products(tree.points[member], entries[near])  # apart from the point's own square
        points.append(member)
        found.append(near[away.argmin(axis=1)])
        a = b
    return whole, np.concatenate(points), np.concatenate(found)


def entry_sums(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per entry, the sum and the number of the points nearest to it."""
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    whole, points, found = nearest(tree, entries)
    for at, nodes, part in whole:
        np.add.at(sums, part, tree.levels[at][2][nodes])
        np.add.at(counts, part, np.diff(tree.edges[at])[nodes])
    np.add.at(sums, found, tree.points[points])
    return sums, counts + np.bincount(found, minlength=len(entries))


def entry_numbers(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """Per point, in tree order, the nearest entry."""
    out = np.empty(len(tree.points), np.int64)
    whole, points, found = nearest(tree, entries)
    for at, nodes, part in whole:
        for node, entry in zip(nodes.tolist(), part.tolist()):
            out[tree.edges[at][node] : tree.edges[at][node + 1]] = entry
    out[points] = found
    return out


def _blocks(rows: DataFrame, parts: int, length: int) -> DataFrame:
    """The rows in blocks, each with its parts in tree order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(at, BLOCK) for at in range(0, batch.num_rows, BLOCK)):
                n = some.num_rows
                whole = some.column("whole").flatten().to_numpy().reshape(n, parts, length)
                orders = [Tree.order(whole[:, p], LEAF) for p in range(parts)]
                points = np.stack([whole[o, p] for p, o in enumerate(orders)])
                small = not points.size or np.abs(points).max() < 2**31
                row = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), some.column("row"))
                columns = [row, pa.array([np.stack(orders).astype("<i4").tobytes()]), pa.array([points.astype("<i4" if small else "<i8").tobytes()])]
                yield pa.RecordBatch.from_arrays(columns, names=["rows", "orders", "points"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"rows array<{kind}>, orders binary, points binary")


def _trees(orders: pa.Scalar, points: pa.Scalar, parts: int, length: int) -> tuple[np.ndarray, list[Tree]]:
    each = np.frombuffer(orders.as_buffer(), "<i4").reshape(parts, -1)
    kind = "<i4" if points.as_buffer().size == each.size * length * 4 else "<i8"
    values = np.frombuffer(points.as_buffer(), kind).reshape(parts, -1, length).astype(np.int64)
    return each, [Tree(v, LEAF) for v in values]


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean of its parts, rounded down."""
    parts, size, length = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros((parts, size), np.int64)
        for batch in batches:
            for orders, points in zip(batch.column("orders"), batch.column("points")):
                for p, tree in enumerate(_trees(orders, points, parts, length)[1]):
                    more, n = entry_sums(tree, books[p])
                    sums[p] += more
                    counts[p] += n
        part, entry = np.nonzero(counts)
        total = pa.array(list(sums[part, entry]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), total], names=["part", "entry", "n", "total"])

    found = blocks.select("orders", "points").mapInArrow(run, "part bigint, entry bigint, n bigint, total array<bigint>")
    columns = [F.sum(F.col("total")[i]) for i in range(length)]
    out = books.copy()
    for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*columns).alias("total")).collect():  # an entry each
        out[row.part, row.entry] = [x // row.n for x in row.total]
    return out


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
    parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with column ``codes``, the number of the nearest entry for
    each part, and ``code_error``, the squared distance to these entries; and
    the codebooks as integers (part, entry, place).

    Components count as ``floor(scale * x)``, and all else is exact: ties go to the
    lower entry and means are rounded down.  The codebooks start as the
    vectors with the smallest keys; there are fewer entries if there are fewer
    vectors.  An entry that no part is nearest to stays where it is.

    Rows are left out if their vector is null, holds a null or a number that isn't
    finite, or is not as long as the one with the smallest key.  That length
    has to be a multiple of ``parts``, and scaled components have to lie within
    ``2**24``.  Columns called ``codes`` and ``code_error`` are replaced; repeated rows count as often
    as they come.  Without vectors both results are empty.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = [f"`{c}`" for c in vectors.columns if c.lower() not in ("codes", "code_error")]
    rows = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    rows = rows.select(F.struct(*kept).alias("row"), whole.alias("whole"), F.col(key).alias("key"))
    length = rows.agg(F.min_by(F.size("whole"), "key")).first()[0] or 0
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("whole") == length)
    first = rows.orderBy("key").limit(entries).select("whole").collect()  # the codebooks' size
    books = np.array([r.whole for r in first], np.int64).reshape(len(first), parts, length // parts).swapaxes(0, 1)
    blocks = materialize(_blocks(rows.drop("key"), parts, length // parts), "vector-blocks")
    for _ in range(rounds if len(first) else 0):
        books = _moved(blocks, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, orders, points in zip(batch.column("rows"), batch.column("orders"), batch.column("points")):
                orders, trees = _trees(orders, points, parts, length // parts)
                codes, error = np.empty((orders.shape[1], parts), np.int32), np.zeros(orders.shape[1], np.int64)
                for p, tree in enumerate(trees):
                    found = entry_numbers(tree, books[p])
                    codes[orders[p], p] = found
                    error[orders[p]] += ((tree.points - books[p][found]) ** 2).sum(axis=1)
                ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts)
                columns = [row.values, pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "codes", "code_error"])

    coded = blocks.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, codes array<int>, code_error bigint")
    return coded.select("row.*", "codes", "code_error"), books
