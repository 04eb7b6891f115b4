"""Near-duplicate documents by MinHash bands, odd sketches and exact checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.chunked_bpe import slices
from tableflow.llm.components import connected_components
from tableflow.llm.shingles import shingle_set
from tableflow.llm.storage import discard, materialize

#: A band joins eight MinHash samples of the set. Texts of similarity
#: 0.75 share none of the 96 bands about once in 25,000 times; texts that only
#: have a passage in common hardly ever share one.
BANDS, PARTS = 96, 8
#: Samples of a small set mostly are different shingles, so its bands agree less
#: often. Sets of under ``SMALL`` shingles have more bands to make up for it.
SMALL, SMALL_BANDS = 200, 140
SAMPLES = BANDS * PARTS
SKETCH_BITS = 4096
#: Mean number of classes that ask, and of those that answer, in one comparison.
BLOCK = 512
#: The same for comparisons of whole sets, in shingles.
BLOCK_SHINGLES = 2**19
_DRAW = np.random.default_rng(75)
_XOR = _DRAW.integers(0, 2**32, (SMALL_BANDS, 1), dtype=np.uint32)
_FACTOR = _DRAW.integers(0, 2**31, (SMALL_BANDS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SEATS = np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Eight samples of the set for each band, as (bands, parts).

    Each band lays the shingles out on a circle by a hash of its own.  Its
    samples are the first ones after eight even marks, as distances from the
    mark, so two sets agree on a sample as often as they are similar.  As
    every band splits the set in another way, no change to a short text can
    spoil all bands at once.
    """
    bands = SMALL_BANDS if len(shingles) < SMALL else BANDS
    least = np.full((bands, PARTS), 2**32 - 1, np.uint32)
    folded = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    for at in range(0, len(folded), 1024):
        values = (folded[at : at + 1024] ^ _XOR[:bands]) * _FACTOR[:bands]
        for part in range(PARTS):
            mark = np.uint32(part * 2**32 // PARTS)
            np.minimum(least[:, part], (values - mark).min(axis=1), out=least[:, part])
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    """A bitmap in which each sample flips one bit.

    Equal samples of two sets flip the same bit, so in the exclusive or of
    their sketches only the samples that differ are left.
    """
    x = (samples.astype(np.uint64) + _SEATS) * np.uint64(0xD6E8FEB86659FD93)
    bits = np.bincount(((x ^ (x >> np.uint64(29))) >> np.uint64(11)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS)
    return np.packbits((bits & 1).astype(np.uint8)).tobytes()


def sketch_similarity(ones: np.ndarray) -> np.ndarray:
    """The similarity of two sets whose sketches differ in ``ones`` bits."""
    left = np.maximum(1 - 2 * ones / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(left)


def _features(docs: DataFrame) -> DataFrame:
    """Per document: the size and a 128-bit digest of its shingle set, its
    bands and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, digests, bands, sketches = [], [], [], []
                for text in part.column("text").to_pylist():
                    found = shingle_set(text)
                    samples = min_hashes(found)
                    rows = samples.astype(np.uint64)
                    keys = np.arange(len(rows), dtype=np.uint64)
                    for i in range(PARTS):
                        keys = (keys ^ rows[:, i]) * np.uint64(0x9E3779B97F4A7C15)
                        keys ^= keys >> np.uint64(32)
                    sizes.append(len(found))
                    mixed = found * np.uint64(0xD1B54A32D192ED03)
                    total = found.sum(dtype=np.uint64), (mixed ^ (mixed >> np.uint64(31))).sum(dtype=np.uint64)
                    digests.append(np.array(total, np.uint64).tobytes())
                    bands.append(keys.view(np.int64))
                    sketches.append(odd_sketch(samples[:BANDS].ravel()))
                flat = pa.array(np.concatenate(bands) if bands else [], pa.int64())
                offsets = pa.array(np.cumsum([0, *map(len, bands)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                        pa.ListArray.from_arrays(offsets, flat), pa.array(sketches, pa.binary()),
                    ],
                    names=["id", "n_shingles", "digest", "bands", "sketch"],
                )

    return docs.mapInArrow(run, "id bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch binary")


def _similar(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[int | None, np.ndarray | None] = (None, None)
        for batch in batches:
            keep = []
            columns = (batch.column(i) for i in range(4))
            for a, b, text_a, text_b in zip(*columns):
                if held[0] != a.as_py():
                    held = a.as_py(), shingle_set(text_a.as_py())
                one, other = held[1], shingle_set(text_b.as_py())
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(texts, "b").join(texts.toDF("a", "text_a"), "a")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def _most_different_bits(percent: int) -> int:
    """In how many bits two sketches may differ before they rule out the
    similarity: then its estimate lies over six standard errors below."""
    error = 6 * (percent / 100 * (1 - percent / 100) / SAMPLES) ** 0.5
    return max(x for x in range(SKETCH_BITS // 2) if sketch_similarity(np.array(x)) >= percent / 100 - error)


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose sketches or sizes rule out the similarity."""
    most = _most_different_bits(percent)

    @F.pandas_udf("boolean")
    def near(one, other):
        bits = [np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (one, other)]
        return pd.Series(np.bitwise_count(bits[0] ^ bits[1]).sum(axis=1, dtype=np.int64) <= most)

    both = pairs.join(sketches.toDF("b", "sketch_b", "size_b"), "b").join(sketches.toDF("a", "sketch_a", "size_a"), "a")
    fits = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return both.where(fits).where(near("sketch_a", "sketch_b")).select("a", "b")


class _Joined(dict):
    """Sets of numbers that grow together, each named after its least one."""

    def name(self, x: int) -> int:
        while (up := self.get(x, x)) != x:
            self[x] = x = self.get(up, up)
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.name(a), self.name(b)
        self[max(a, b)] = min(a, b)


def _cells(members: DataFrame, group: str, block: int) -> DataFrame:
    """Deal the ``members`` of each group (``group``, ``id``, ``component``,
    ``weight`` and more) into cells, so that all classes of different
    components meet.

    Classes of a group's largest component need no comparison with each other.
    The others ask, everyone answers, and both are dealt by a hash into blocks
    of about ``block`` in weight.  Groups of one component are left out.
    """
    parts = members.groupBy(group, "component").agg(F.sum("weight").alias("n"))
    groups = parts.groupBy(group).agg(
        F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("largest")
    )
    # As a second key, a hash of the first makes the join shuffle both sides
    # anew, so that Spark can split a group with very many classes.
    again = F.hash(group).alias("h")
    groups = groups.where("n > most").select(
        group, again, "largest", F.ceil(F.col("n") / block).alias("answering"),
        F.ceil((F.col("n") - F.col("most")) / block).alias("asking"),
    )
    rows = members.select("*", again).join(groups, [group, "h"])
    answers = F.expr(f"transform(sequence(1, asking), q -> struct(xxhash64({group}, q, pmod(xxhash64(id), answering)) AS cell, false AS asks))")
    asks = F.expr(f"transform(sequence(1, answering), r -> struct(xxhash64({group}, 1 + pmod(xxhash64(id, 1), asking), r - 1) AS cell, true AS asks))")
    cells = F.when(F.col("component") == F.col("largest"), answers).otherwise(F.concat(answers, asks))
    return rows.withColumn("at", F.explode(cells)).select("at.*", *[c for c in members.columns if c not in (group, "weight")])


def _runs_of_cells(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """The rows of each cell that ask and that answer, in the order they come."""
    cell, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "asks"))
    edges = np.flatnonzero((cell[1:] != cell[:-1]) | (asks[1:] != asks[:-1])) + 1
    for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(cell)]):
        if end > start:
            yield int(cell[start]), bool(asks[start]), batch.slice(start, end - start)


def _bits(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(len(sketches), -1)


def _families(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(``id``, ``component``, ``other``): the classes which sketches and sizes
    let be similar to one of another component in the same band of ``members``
    (``band``, ``id``, ``component``).  ``other`` is a component that such
    pairs lead to, its own or another; together the rows connect all that
    the pairs do, in far fewer rows than there are pairs."""
    most = _most_different_bits(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, asking, joined = None, [], _Joined()
        for batch in batches:
            found = []
            for cell, asks, part in _runs_of_cells(batch):
                if cell != current:
                    current, asking, joined = cell, [], _Joined()
                ids, component, size = (part.column(c).to_numpy() for c in ("id", "component", "n_shingles"))
                bits = _bits(part.column("sketch"))
                if asks:
                    asking += zip(ids.tolist(), component.tolist(), bits, size.tolist())
                    continue
                met, those = np.zeros(len(ids), bool), []
                for one, own, sketch, n in asking:
                    near = np.bitwise_count(bits ^ sketch).sum(axis=1, dtype=np.int64) <= most
                    near &= (100 * np.minimum(size, n) >= percent * np.maximum(size, n)) & (component != own)
                    if near.any():
                        met |= near
                        those.append((one, own))
                        for other in set(component[near].tolist()):
                            joined.join(own, other)
                those += zip(ids[met].tolist(), component[met].tolist())
                found += [(one, own, joined.name(own)) for one, own in those]
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["id", "component", "other"])

    rows = members.join(sketches, "id").withColumn("weight", F.lit(1))
    rows = _cells(rows, "band", BLOCK).repartition("cell").sortWithinPartitions("cell", F.desc("asks"))
    return rows.mapInArrow(run, "id bigint, component bigint, other bigint").distinct()


def _across_components(members: DataFrame, sketches: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between components of which classes are similar.

    ``members`` (``family``, ``id``, ``component``) are compared with all of
    other components in their family: first by sketch and size, then by their
    whole shingle sets.  Each text goes to few cells, however many others it
    is compared with there, and a cell tells only the links that join its
    components, not every similar pair.
    """
    most = _most_different_bits(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, asking, joined = None, [], _Joined()
        for batch in batches:
            links = []
            for cell, asks, part in _runs_of_cells(batch):
                if cell != current:
                    current, asking, table, joined = cell, [], None, _Joined()
                component, bits = part.column("component").to_pylist(), _bits(part.column("sketch"))
                sets = (shingle_set(text.as_py()) for text in part.column("text"))
                if asks:
                    asking += zip(component, bits, sets)
                    continue
                if not asking:
                    continue
                if table is None:
                    table = np.stack([a[1] for a in asking]), np.array([len(a[2]) for a in asking])
                for own, sketch, one in zip(component, bits, sets):
                    near = np.bitwise_count(table[0] ^ sketch).sum(axis=1, dtype=np.int64) <= most
                    near &= 100 * np.minimum(table[1], len(one)) >= percent * np.maximum(table[1], len(one))
                    for at in np.flatnonzero(near).tolist():
                        its, _, other = asking[at]
                        if joined.name(its) == joined.name(own):
                            continue
                        both = len(np.intersect1d(one, other, assume_unique=True))
                        if 100 * both >= percent * (len(one) + len(other) - both):
                            joined.join(its, own)
                            links.append((its, own))
            columns = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["a", "b"])

    # Few classes are members, so each join first cuts a large table down to them.
    own = sketches.join(members.select("id"), "id", "left_semi")
    rows = members.join(docs, "id").join(own, "id")
    # A short text takes time for its sketch, too.
    rows = rows.select("family", "id", "component", "sketch", "text", (F.col("n_shingles") + 256).alias("weight"))
    rows = _cells(rows, "family", BLOCK_SHINGLES).repartition("cell").sortWithinPartitions("cell", F.desc("asks"))
    return rows.mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """(``key``, ``n_shingles``, ``component_id``) for each document.

    Two documents are linked if their sets of five-word shingles have a
    Jaccard similarity of ``percent`` in a hundred or more.  ``component_id`` is the
    smallest key that links lead to, a document's own if there are none.

    1. Documents with equal sets are one class, which its smallest key stands
       for from here on.
    2. Classes that share a MinHash band are candidates.  Each is first compared
       with the smallest one in its band, which joins most copies.
    3. Where a band still holds several components, every class outside the
       largest is compared with all classes of other components by sketch, in
       blocks of bounded size.  Components with classes that may be similar
       are a family.
    4. Within each family, those classes are compared once more in the same
       way, now by their whole sets.

    Two documents are linked if the odd sketches don't rule it out and the
    whole sets confirm it.

    Null and empty texts are linked with nothing.  ``key`` should be unique:
    rows that share one are one document with several texts.  Null keys are
    left out.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("binary").alias("text"))
    rows = rows.where("id is not null")
    found = materialize(_features(rows), "shingle-features")
    filled = found.where("n_shingles > 0")
    same = ["digest", "n_shingles"]
    classes = filled.groupBy("digest").agg(
        F.min("n_shingles").alias("n_shingles"), F.min_by(F.struct("id", "bands", "sketch"), "id").alias("first")
    )
    classes = materialize(classes.select(*same, "first.*"), "shingle-classes")
    sketches = classes.select("id", "sketch", "n_shingles")
    groups = _groups(classes, sketches, rows, percent)
    named = classes.select(*same, "id").join(groups, "id", "left")
    named = named.select(*same, F.coalesce("component", "id").alias("component_id"))
    # ``digest`` settles ``n_shingles``; as a second key it makes the join
    # shuffle both sides anew, so that Spark can split a text with many copies.
    out = found.select("id", *same).join(named, same, "left")
    out = out.select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    out = materialize(out, "near-duplicates")  # small, unlike what it comes from
    discard(found, classes)
    return out


def _groups(classes: DataFrame, sketches: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """(``id``, ``component``) of all classes that similar pairs connect."""
    bands = classes.select("id", F.explode("bands").alias("band"))
    # As a second key, a hash of the first makes a join shuffle both sides
    # anew, so that Spark can split a band with very many classes.
    again = F.hash("band").alias("h")
    shared = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    members = bands.select("id", "band", again).join(shared.select("band", again, "first"), ["band", "h"])
    members = materialize(members.select("band", "id", "first"), "band-members")
    pairs = members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = materialize(_similar(_plausible(pairs, sketches, percent), rows, percent), "links")
    groups = connected_components(links, "a", "b").toDF("id", "component")
    located = members.join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    near = materialize(_families(materialize(located, "located-members"), sketches, percent), "near-components")
    families = connected_components(near, "component", "other").toDF("component", "family")
    members = materialize(near.select("id", "component").distinct().join(families, "component"), "family-members")
    more = materialize(_across_components(members, sketches, rows, percent), "more-links")
    return connected_components(groups.toDF("a", "b").union(more), "a", "b").toDF("id", "component")
