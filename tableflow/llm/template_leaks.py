"""Benchmark items in documents, also with other numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableflow.llm.storage import materialize

#: Units that count as one when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi mile miles mg g kg t oz lb lbs ml l s sec second seconds min minute minutes h hour hours "
    "day days week weeks month months year years usd eur gbp dollar dollars euro euros cent cents percent"
).split()

WINDOW = 5
#: Windows of the benchmark that may be sent to every executor, at some 50
#: bytes each. A larger benchmark is shuffled with the documents instead.
MOST_BROADCAST = 2_000_000

_NUMBER, _NAME, _UNIT = "#", "~", "@"


def template_words(text: Column) -> Column:
    """The words of a text in lower case; numbers, units and names keep their
    value behind a sign of their type, as in ``#12``, ``@km`` and ``~Anna``.

    A unit is one of ``UNITS`` behind a number, a name a capitalised word
    within a sentence.  The signs themselves are dropped from the text first,
    with all other punctuation.
    """
    text = F.translate(F.coalesce(text, F.lit("")), _NUMBER + _NAME + _UNIT, "   ")
    text = F.regexp_replace(text, r"(?<=[\p{Ll},;:] )(\p{Lu}\p{Ll}+)", f"{_NAME}$1")
    text = F.regexp_replace(text, r"(\p{N}+(?:[.,:]\p{N}+)*)", f" {_NUMBER}$1 ")
    text = F.regexp_replace(text, rf"({_NUMBER}\S+ +)(?=(?i:{'|'.join(UNITS)})(?!\p{{L}}))", f"$1{_UNIT}")
    words = F.split(F.lower(text), rf"[^\p{{L}}\p{{M}}\p{{N}}.,:{_NUMBER}{_NAME}{_UNIT}]+|[.,:]+(?!\p{{N}})|(?<!\p{{N}})[.,:]+")
    return F.filter(words, lambda w: w != "")


def _is_slot(word: Column) -> Column:
    return F.substring(word, 1, 1).isin(_NUMBER, _NAME, _UNIT)


def _windows(rows: DataFrame, key: str, text: str) -> DataFrame:
    """(``key``, ``at``, ``window``, ``slots``) for each run of five template
    words: its hash, in which only the type of a slot counts, and the values
    that fill its slots."""
    rows = rows.where(F.col(key).isNotNull()).select(key, template_words(F.col(text)).alias("words"))
    kinds = F.transform("words", lambda w: F.xxhash64(F.when(_is_slot(w), F.substring(w, 1, 1)).otherwise(w)))
    rows = rows.select(key, "words", kinds.alias("kinds"), F.exists("words", _is_slot).alias("any"))
    last = F.size("kinds") - WINDOW
    none = F.array().cast("array<string>")
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.struct(
            F.xxhash64(*[F.get("kinds", i + n) for n in range(WINDOW)]).alias("window"),
            F.when(F.col("any"), F.filter(F.slice("words", i + 1, WINDOW), _is_slot)).otherwise(none).alias("slots"),
        ),
    )
    # An outer explode: from a plain one Spark derives a filter on the array,
    # and would make the array anew, word by word, to evaluate it.
    rows = rows.select(key, F.when(last >= 0, runs).alias("runs")).select(key, F.posexplode_outer("runs").alias("at", "run"))
    return rows.select(key, "at", "run.window", "run.slots").where("window is not null")


def _near_occurrences(matches: DataFrame) -> DataFrame:
    """The matches by stretches of the documents (``doc``, ``item``, ``part``,
    ``item_at``, ``slots``), with one for each of an item's windows.

    A match tells where the item would begin.  Those that tell the same
    place are a stretch, which a copy without added or missing words fills alone.  So
    are those that tell places less than half an item apart, for copies with such
    words; there, of several matches of a window, the one counts whose
    beginning most others share.
    """
    step = F.greatest(F.floor(F.col("n_windows") / 4), F.lit(1))
    block = F.floor(F.col("begin") / step)
    parts = F.array(
        F.struct(F.lit(1).alias("kind"), F.col("begin").alias("at")),
        F.struct(F.lit(2).alias("kind"), block.alias("at")),
        F.struct(F.lit(2).alias("kind"), (block - 1).alias("at")),
    )
    rows = matches.withColumn("begin", (F.col("at") - F.col("item_at")).cast("bigint"))
    rows = rows.select("doc", "item", "begin", "item_at", "slots", F.explode(parts).alias("part"))
    lines = rows.groupBy("doc", "item", "part", "begin").agg(F.collect_set(F.struct("item_at", "slots")).alias("held"))
    rows = lines.select("doc", "item", "part", F.struct(F.size("held"), -F.col("begin")).alias("rank"), F.explode("held").alias("one"))
    rows = rows.groupBy("doc", "item", "part", "one.item_at").agg(F.max_by("one.slots", "rank").alias("slots"))
    return rows.select("doc", "item", "part", "item_at", "slots")


def find_leaks(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", share: float = 0.75, agreement: float = 0.75,
) -> DataFrame:
    """The documents that contain benchmark items: (``key``, ``item_key``,
    ``n_found``, ``n_windows``, ``slot_agreement``).

    An item is found if a document holds at least ``share`` of its windows of five
    template words, and if the slots fit: wherever the item repeats a number,
    name or unit, the document repeats the one it has put in its place.
    ``slot_agreement`` is the part of slots for which that holds, at least
    ``agreement``, and null for an item without slots.

    Both are judged for each stretch in which the item may stand, so what
    else a document holds, such as the same item with other numbers, hides
    nothing.  They are also judged for the document as a whole, which finds items in
    scattered pieces.  The figures are those of the fullest occurrence that passes.

    Null and empty texts, and items of under five words, match nothing.
    Repeated rows with the same key are one document or item; rows without
    a key are left out.
    """
    found = _windows(items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")), "item", "text")
    found = found.toDF("item", "item_at", "window", "item_slots")
    sizes = found.groupBy("item").agg(F.countDistinct("item_at").alias("n_windows"))
    rows = _windows(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), "doc", "text")
    matches = rows.join(F.broadcast(found) if found.count() <= MOST_BROADCAST else found, "window")
    matches = matches.select("doc", "item", "at", "item_at", F.arrays_zip("item_slots", "slots").alias("slots"))
    matches = materialize(matches, "leak-windows")
    # No stretch holds more of an item than the whole document.
    held = matches.groupBy("doc", "item").agg(F.countDistinct("item_at").alias("n_found")).join(sizes, "item")
    held = held.where(F.col("n_found") >= share * F.col("n_windows")).select("doc", "item", "n_windows")
    matches = materialize(matches.join(held, ["doc", "item"]), "leak-candidates")
    whole = F.struct(F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("at")).alias("part")
    filled = _near_occurrences(matches).union(matches.select("doc", "item", whole, "item_at", "slots").distinct())
    place = ["doc", "item", "part"]
    filled = materialize(filled, "leak-occurrences")
    counted = filled.groupBy(*place).agg(F.countDistinct("item_at").alias("n_found")).join(sizes, "item")
    counted = counted.where(F.col("n_found") >= share * F.col("n_windows"))
    values = filled.where(F.size("slots") > 0).select(*place, F.explode("slots").alias("slot"))
    values = values.groupBy(*place, "slot").agg(F.count("*").alias("n"))
    values = values.groupBy(*place, "slot.item_slots").agg(F.max("n").alias("most"), F.sum("n").alias("n"))
    values = values.groupBy(*place).agg((F.sum("most") / F.sum("n")).alias("slot_agreement"))
    leaks = counted.join(values, place, "left")
    leaks = leaks.where(F.coalesce("slot_agreement", F.lit(1.0)) >= agreement)
    leaks = leaks.groupBy("doc", "item", "n_windows").agg(F.max(F.struct("n_found", "slot_agreement")).alias("best"))
    return leaks.select(
        F.col("doc").alias(key), F.col("item").alias(item_key), "best.n_found", "n_windows", "best.slot_agreement"
    )
