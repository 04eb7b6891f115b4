"""Training pairs from chosen and rejected conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rendered(turn: Column) -> Column:
    """A turn as text, with its role in a line of its own."""
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n"))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _mask(turns: Column, trained: str) -> Column:
    """Where the contents of the ``trained`` role's turns lie in the rendered
    text, as (``start``, ``length``) in characters: only these count in
    training."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(turn["role"]) + 5
        span = F.struct(start.alias("start"), F.char_length(turn["text"]).alias("length"))
        spans = F.when(turn["role"] == trained, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["at"] + F.char_length(_rendered(turn))).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, empty, step, lambda state: state["spans"])


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text", trained: str = "assistant",
) -> DataFrame:
    """One row per conversation that has both a chosen and a rejected form:
    (``key``, ``n_shared_turns``, ``prompt``, ``chosen``, ``rejected``,
    ``chosen_mask``, ``rejected_mask``).

    The turns that both begin with are rendered once, as the prompt; what
    follows is rendered for each side.  If one side ends where the other goes on, its
    completion is empty; if both are equal, both are.  The masks mark the
    ``trained`` role's words in the completions.

    Turns are ordered by number, then role and text.  Turns of equal number,
    role and text are one turn delivered twice.  A null role or text counts
    as empty; rows without a key are left out.
    """
    sides = []
    for name, table in (("a", chosen), ("b", rejected)):
        row = F.struct(
            F.col(turn).cast("bigint").alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        )
        none = F.lit(None).cast("struct<turn:bigint,role:string,text:string>")
        sides.append(table.select(F.col(key).alias("key"), *[(row if name == side else none).alias(side) for side in "ab"]))
    both = sides[0].union(sides[1]).where("key is not null").distinct().groupBy("key")
    both = both.agg(F.sort_array(F.collect_list("a")).alias("a"), F.sort_array(F.collect_list("b")).alias("b"))
    both = both.where((F.size("a") > 0) & (F.size("b") > 0))
    same = F.zip_with("a", "b", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    shared = F.coalesce(F.array_position(same, False) - 1, F.lit(0))
    shared = F.when(F.array_contains(same, False), shared).otherwise(F.size("a")).cast("int")
    both = both.withColumn("n", shared)
    rest = {side: F.slice(side, F.col("n") + 1, F.greatest(F.size(side) - F.col("n"), F.lit(0))) for side in "ab"}
    both = both.withColumns({"rest_a": rest["a"], "rest_b": rest["b"]})
    return both.select(
        F.col("key").alias(key), F.col("n").alias("n_shared_turns"), _text(F.slice("a", F.lit(1), F.col("n"))).alias("prompt"),
        _text(F.col("rest_a")).alias("chosen"), _text(F.col("rest_b")).alias("rejected"),
        _mask(F.col("rest_a"), trained).alias("chosen_mask"), _mask(F.col("rest_b"), trained).alias("rejected_mask"),
    )
