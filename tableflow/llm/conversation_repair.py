"""Repair of conversations with missing, repeated, empty or misattributed turns.

A repaired conversation may start with a system turn; then user and assistant
take turns, and the assistant speaks last.  Each turn is kept, given to another
speaker or deleted, and turns without text may be inserted.  The cheapest edits
are found by a Viterbi search over who spoke last.
"""

from __future__ import annotations

import functools
import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.chunked_bpe import slices
from tableflow.llm.storage import materialize

#: States of the search: who spoke last.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {
    (NOBODY, "s"): SYSTEM, (NOBODY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT,
}
NEXT = {NOBODY: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: From any state, this pays for making up for having been in another one.
MARGIN = INSERT + DELETE
#: A conversation is searched in segments of so many turn numbers (a power of two).
SEGMENT_BITS = 9
SPACES = " \t\n\x0b\x0c\r"

Moves = dict[int, list[tuple[int, int, str]]]


def turn_moves(initial: str, fault: str | None) -> Moves:
    """What can be done with a turn after each state: (next state, cost, edits)."""
    moves: Moves = {}
    extra = TRUNCATED if fault == "truncated" else 0
    for state in NEXT:
        moves[state] = []
        for now, paid, edits in ((state, 0, ""), (NEXT[state], INSERT, "I")):
            moves[state].append((now, paid + DELETE, edits + "D"))
            if fault in (None, "truncated"):
                moves[state].append((NEXT[now], paid + REROLE + extra, edits + "R"))
                if (now, initial) in KEPT:
                    moves[state].append((KEPT[now, initial], paid + extra, edits + "K"))
    return moves


#: What is missing at the end of a conversation.
ENDING: Moves = {
    NOBODY: [(NOBODY, 0, "")],
    ASSISTANT: [(ASSISTANT, 0, "")],
    USER: [(ASSISTANT, INSERT, "I")],
    SYSTEM: [(ASSISTANT, 2 * INSERT, "II")],
}

#: The surviving states with their cost above the cheapest, in the order of their edits.
Front = tuple[tuple[int, int], ...]


def advance(front: Front, moves: Moves) -> tuple[Front, list[tuple[int, str]], int]:
    """The next front, the survivor and edits that each of its states comes
    from, and by how much the cheapest cost has grown.

    Of equally cheap ways to a state the one whose edits come first in ASCII
    order stays.  Every survivor's edits end with the same turn, so none is the
    start of another: the order of two survivors settles that of all that
    follows from them, and only ways from the same one need a look at the new
    edits.
    """
    best: dict[int, tuple[int, int, str]] = {}
    for rank, (state, over) in enumerate(front):
        for to, cost, edits in moves[state]:
            way = over + cost, rank, edits
            if to not in best or way < best[to]:
                best[to] = way
    least = min(best.values())[0]
    kept = sorted((rank, edits, to, cost - least) for to, (cost, rank, edits) in best.items() if cost - least <= MARGIN)
    return tuple((to, over) for _, _, to, over in kept), [(rank, edits) for rank, edits, _, _ in kept], least


@functools.lru_cache(maxsize=100_000)
def advance_turn(front: Front, initial: str, fault: str | None) -> tuple[Front, list[tuple[int, str]], int]:
    """``advance`` by one turn.  Few fronts ever occur, so most are looked up."""
    return advance(front, turn_moves(initial, fault))


class Survivors:
    """The ways that may still be the cheapest, as a tree of steps back.

    Each step counts the later steps and survivors that refer to it.  As soon
    as only one step of the oldest level is still referred to, all survivors
    share it, and it moves to ``agreed``; so the tree holds only what the
    survivors differ in.
    """

    def __init__(self, state: int):
        self.front: Front = ((state, 0),)
        self.cost = 0
        self.agreed: deque[tuple[int, str]] = deque()  # the state before a step, and its edits
        self._levels: deque[list[list]] = deque()
        self._ends: list[list | None] = [None]

    def step(self, front: Front, ways: list[tuple[int, str]], cost: int) -> None:
        ends = []
        for rank, edits in ways:
            back = self._ends[rank]
            if back is not None:
                back[3] += 1
            ends.append([back, self.front[rank][0], edits, 1])
        for end in self._ends:
            while end is not None:
                end[3] -= 1
                end = end[0] if end[3] == 0 else None
        self._levels.append(ends)
        self._ends, self.front, self.cost = ends, front, self.cost + cost
        while self._levels and len(shared := [s for s in self._levels[0] if s[3]]) == 1:
            self.agreed.append((shared[0][1], shared[0][2]))
            self._levels.popleft()
            for later in self._levels[0] if self._levels else ():
                later[0] = None
        if not self._levels:
            self._ends = [None]

    def ways(self) -> list[tuple[int, int, str]]:
        """(state, cost, all edits) of each survivor, in the order of the edits."""
        start, out = "".join(edits for _, edits in self.agreed), []
        for (state, over), end in zip(self.front, self._ends):
            tail = []
            while end is not None:
                tail.append(end[2])
                end = end[0]
            out.append((state, self.cost + over, start + "".join(reversed(tail))))
        return out

    def finish(self) -> None:
        """End the conversation; then all of the cheapest way is agreed."""
        self.step(*advance(self.front, ENDING))
        rank = min(range(len(self.front)), key=lambda i: self.front[i][1])
        self.step((self.front[rank],), [(rank, "")], 0)


_COUNTS = ["blank", "duplicate", "truncated", "illegal"]
_LEGAL = {"su", "ua", "au"}
_ORDER = ["turn", "role", "hash_a", "hash_b"]


def _segment_ways(rows: DataFrame, conv_type: str) -> DataFrame:
    """Per segment: its counts, and the cheapest edits from each state to each."""
    left = F.rtrim("text", F.lit(SPACES))
    fault = F.when(left == "", "blank").when(~F.right(left, F.lit(1)).isin(".", "!", "?"), "truncated")
    light = rows.select("conv", "segment", *_ORDER, fault.alias("fault"))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    first = light.groupBy("conv", "role", "hash_a", "hash_b").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1").select(F.col("conv").alias("c"), F.col("role").alias("r"), F.col("hash_a").alias("a"), F.col("hash_b").alias("b"), "first")
    light = light.join(first, F.expr("conv <=> c and role = r and hash_a = a and hash_b = b"), "left")
    light = light.select("conv", "segment", *_ORDER, "fault", F.coalesce(place > F.col("first"), F.lit(False)).alias("again"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, out, schema = None, [], None

        def close() -> None:
            ways = [{"start": s, "end": e, "cost": c, "edits": t} for s, search in enumerate(searches) for e, c, t in search.ways()]
            out.append({"conv": at[0], "segment": at[1], **seen, "turns": turns, "low": low, "high": high, "head": head, "tail": last[1][:1], "ways": ways})

        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv"), *_WAYS])
            for conv, segment, *this, fault, again in zip(*(c.to_pylist() for c in batch.columns)):
                turn, role = this[:2]
                if at != (conv, segment):
                    if at:
                        close()
                    at, last, turns, low, head = (conv, segment), None, 0, turn, role[:1]
                    searches, seen = [Survivors(s) for s in range(4)], dict.fromkeys(_COUNTS, 0)
                if fault != "blank" and (again or last == this):
                    fault = "duplicate"
                if fault:
                    seen[fault] += 1
                seen["illegal"] += last is not None and last[1][:1] + role[:1] not in _LEGAL
                turns += turn is not None and (last is None or last[0] != turn)
                last, high = this, turn
                for search in searches:
                    search.step(*advance_turn(search.front, role[:1], fault))
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out.clear()
        if at:
            close()
            yield pa.RecordBatch.from_pylist(out, schema)

    counts = ", ".join(f"{c} bigint" for c in [*_COUNTS, "turns", "low", "high"])
    ways = "array<struct<start:int,end:int,cost:bigint,edits:string>>"
    light = light.repartition("conv", "segment").sortWithinPartitions("conv", "segment", *_ORDER)
    return light.mapInArrow(run, f"conv {conv_type}, segment bigint, {counts}, head string, tail string, ways {ways}")


_WAYS = pa.schema(
    [(c, pa.int64()) for c in ["segment", *_COUNTS, "turns", "low", "high"]] + [("head", pa.string()), ("tail", pa.string())]
    + [("ways", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))]
)
_TOTAL = ["gaps", *_COUNTS, "cost"]
_CHOSEN = pa.schema(
    [("segment", pa.int64()), ("start", pa.int32()), ("edits", pa.string()), ("total", pa.struct([(c, pa.int64()) for c in _TOTAL]))]
)


def _chosen(segments: DataFrame, conv_type: str) -> DataFrame:
    """Per segment its edits on the conversation's cheapest way and the state
    before them; the row of the last segment also has the conversation's counts
    and cost."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, search, waiting, out, schema = None, None, deque(), [], None

        def settle() -> None:
            while search.agreed and len(waiting) > 1:
                state, edits = search.agreed.popleft()
                out.append({"conv": conv, "segment": waiting.popleft(), "start": state, "edits": edits})

        def close() -> None:
            search.finish()
            settle()
            gaps = high - low + 1 - turns if turns else 0
            edits = "".join(e for _, e in search.agreed)
            total = {**seen, "gaps": gaps, "cost": search.cost}
            out.append({"conv": conv, "segment": waiting.pop(), "start": search.agreed[0][0], "edits": edits, "total": total})

        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv"), *_CHOSEN])
            for row in batch.to_pylist():
                if search is None or row["conv"] != conv:
                    if search:
                        close()
                    conv, search, low, turns, tail = row["conv"], Survivors(NOBODY), None, 0, None
                    seen = dict.fromkeys(_COUNTS, 0)
                for c in _COUNTS:
                    seen[c] += row[c]
                seen["illegal"] += tail is not None and tail + row["head"] not in _LEGAL
                tail, low, high, turns = row["tail"], row["low"] if low is None else low, row["high"], turns + row["turns"]
                moves: Moves = {}
                for way in row["ways"]:
                    moves.setdefault(way["start"], []).append((way["end"], way["cost"], way["edits"]))
                waiting.append(row["segment"])
                search.step(*advance(search.front, moves))
                settle()
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out.clear()
        if search:
            close()
            yield pa.RecordBatch.from_pylist(out, schema)

    total = ",".join(f"{c}:bigint" for c in _TOTAL)
    ddl = f"conv {conv_type}, segment bigint, start int, edits string, total struct<{total}>"
    return segments.repartition("conv").sortWithinPartitions("conv", "segment").mapInArrow(run, ddl)


_REPAIRED = pa.schema(
    [("segment", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]
)


def _apply(rows: DataFrame, chosen: DataFrame, conv_type: str) -> DataFrame:
    """The turns that the edits leave, in order of ``segment`` and ``place``."""
    edits = chosen.select("conv", "segment", "edits", F.col("start").alias("state"))
    both = edits.unionByName(rows.select("conv", "segment", *_ORDER, "text"), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, schema = None, None

        def inserted() -> None:
            nonlocal state
            while left and left[-1] == "I":
                left.pop()
                state = NEXT[state]
                add(None, ROLES[state], "", "I")

        def add(*turn) -> None:
            nonlocal place
            out.append((conv, segment, place, *turn))
            place += 1

        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv"), *_REPAIRED])
            for part in slices(batch, "text"):
                out: list[tuple] = []
                for row in part.to_pylist():
                    if row["edits"] is not None:
                        if left:
                            inserted()
                        conv, segment, state, place, left = row["conv"], row["segment"], row["state"], 0, list(reversed(row["edits"]))
                        continue
                    inserted()
                    edit = left.pop()
                    if edit == "K":
                        state = KEPT[state, row["role"][:1]]
                        add(row["turn"], row["role"], row["text"], edit)
                    elif edit == "R":
                        state = NEXT[state]
                        add(row["turn"], ROLES[state], row["text"], edit)
                yield _batch(out, schema)
        if left:
            out = []
            inserted()
            yield _batch(out, schema)

    both = both.repartition("conv", "segment").sortWithinPartitions("conv", "segment", F.col("edits").isNull(), *_ORDER)
    ddl = f"conv {conv_type}, segment bigint, place bigint, turn bigint, role string, text string, edit string"
    return both.mapInArrow(run, ddl)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def repair_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of each conversation, as two tables.

    The first has a row for each conversation: ``key``, the counts ``gaps``
    (numbers that no turn has), ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` (neighbours that can't follow each other), the ``cost`` of the
    edits and their initials in order as ``audit``.  The second has the repaired
    turns: ``key``, ``segment``, ``place``, ``turn``, ``role``, ``text`` and the
    ``edit`` that each comes from.  Its order is that of ``segment``, nulls
    first, and ``place``.

    Keeping a turn is free; giving it to the speaker whose turn it is costs 3,
    deleting it 4, inserting an empty one 3.  A turn that is blank, or that
    says what its role has said before, has to go; one that doesn't end with a
    full stop, question or exclamation mark costs 3 more if it stays.  Of equally cheap
    repairs the one whose ``audit`` comes first in ASCII order is taken.

    Turns without a number come first; those that share one go by role, then in
    an order that follows from their texts.  A null role is an empty one, a null
    text is blank, and turns with a null key are one conversation.  Other
    columns are left out.  Long conversations are searched in segments, each in
    a task of its own, for every speaker that they may follow.
    """
    conv_type = turns.schema[key].dataType.simpleString()
    rows = turns.select(
        F.col(key).alias("conv"), F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    rows = rows.withColumns(
        {"segment": F.shiftright("turn", SEGMENT_BITS), "hash_a": F.xxhash64("text"), "hash_b": F.xxhash64(F.lit(1), "text")}
    )
    chosen = materialize(_chosen(_segment_ways(rows, conv_type), conv_type), "conversation-edits")
    in_order = F.sort_array(F.collect_list(F.struct("segment", "edits")))
    audits = chosen.groupBy("conv").agg(
        F.max("total").alias("total"), F.array_join(F.transform(in_order, lambda s: s["edits"]), "").alias("audit")
    )
    summary = audits.select(F.col("conv").alias(key), "total.*", "audit")
    return summary, _apply(rows, chosen, conv_type).withColumnRenamed("conv", key)


def conversation_digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """(``key``, ``sha256``) of each conversation's ``role:text`` lines.  The
    digest needs them one after the other, so they pass through one task."""
    rows = repaired.select(F.col(key).alias("conv"), "segment", "place", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    conv_type = rows.schema["conv"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, out, schema = None, None, [], None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv"), ("sha256", pa.string())])
            for now, line in zip(batch.column("conv").to_pylist(), batch.column("line")):
                if digest is None or now != conv:
                    if digest:
                        out.append((conv, digest.hexdigest()))
                    conv, digest = now, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_buffer())
            yield _batch(out, schema)
            out = []
        if digest:
            yield _batch([(conv, digest.hexdigest())], schema)

    rows = rows.repartition("conv").sortWithinPartitions("conv", "segment", "place")
    return rows.mapInArrow(run, f"conv {conv_type}, sha256 string").withColumnRenamed("conv", key)
