"""Quality of documents by weak supervision: simple rules that may be wrong
vote, and their agreement tells how far to trust each."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that end a word: space and the ASCII controls 9 to 13.
SPACES = " \t\n\x0b\f\r"
_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"


def _shorter_by(text: Column, removed: str) -> Column:
    """How many characters of ``text`` are among ``removed``."""
    return F.char_length(text) - F.char_length(F.translate(text, removed, ""))


def _nth(i: Column, n: int) -> Column:
    return F.get(F.col("_hashes"), i + n)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text, all within Spark SQL.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_lines`` with a word and ``n_dup_lines``, those that equal an earlier
    line; ``n_repeat_words``, the words inside runs of five that come twice or
    more, the first time included; ``n_doubled``, the words that equal the word
    before them; ``n_upper`` and ``n_letters``, the upper-
    case and all letters A-Z; ``n_exclaimed``, exclamation marks.  A null text
    is an empty one, with zeros everywhere.

    No text is split into rows: runs are compared by hash within the row, by
    sorting, and only where a text has a repeated run at all.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    base = docs.withColumn("_value", value).withColumn(
        "_words", F.filter(F.split("_value", _SPACE + "+"), lambda w: w != "")
    )
    base = base.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    last = F.size("_hashes") - 5
    runs = F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*[_nth(i, n) for n in range(5)])),
    ).otherwise(F.array().cast("array<bigint>"))
    base = base.withColumn("_runs", runs)
    base = base.withColumn("_repeats", F.size(F.array_distinct("_runs")) < F.size("_runs"))
    # Sorted by hash, a repeated run stands beside its equals.
    order = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    base = base.withColumn("_order", F.when(F.col("_repeats"), order))
    beside = lambda x, i, d: F.coalesce(F.get("_order", i + d)["h"] == x["h"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter("_order", lambda x, i: beside(x, i, -1) | beside(x, i, 1)), lambda x: x["i"]))
    base = base.withColumn("_starts", starts)
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(F.lit(5), F.coalesce(F.get("_starts", i + 1) - at, F.lit(5)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    lines = F.filter(F.split("_value", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    base = base.withColumn("_lines", lines)
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.translate("_value", SPACES, "")),
        "n_symbols": _shorter_by(F.col("_value"), SYMBOLS),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_doubled": F.size(F.filter("_hashes", lambda h, i: F.get("_hashes", i - 1) == h)),
        "n_upper": _shorter_by(F.col("_value"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_letters": _shorter_by(F.lower("_value"), "abcdefghijklmnopqrstuvwxyz"),
        "n_exclaimed": _shorter_by(F.col("_value"), "!"),
    }
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in counts]
    return base.select(*kept, *[n.cast("bigint").alias(c) for c, n in counts.items()])


def _vote(bad: str, good: str, when: str = "n_words >= 10") -> Column:
    """-1 where ``bad`` holds, 1 where ``good`` holds, and 0, an abstention,
    between the two or where the text is too short to tell."""
    return F.expr(f"CASE WHEN NOT ({when}) THEN 0 WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END")


def default_rules() -> dict[str, Column]:
    """The votes over ``text_measures``, by name of the rule.  Each looks at
    one trait and votes only where it is clear."""
    return {
        "symbols": _vote("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
        "exclaimed": _vote("n_exclaimed > 0.1 * n_words", "n_exclaimed < 0.03 * n_words"),
        "shouted": _vote("n_upper > 0.5 * n_letters", "n_upper < 0.2 * n_letters", "n_letters >= 30"),
        "stuttered": _vote("n_doubled > 0.2 * n_words", "n_doubled < 0.05 * n_words"),
        "repeated_runs": _vote("n_repeat_words > 0.5 * n_words", "n_repeat_words < 0.05 * n_words", "n_words >= 30"),
        "repeated_lines": _vote("n_dup_lines > 0.5 * n_lines", "n_dup_lines = 0", "n_lines >= 4"),
        "word_length": _vote("word_chars NOT BETWEEN 2 * n_words AND 15 * n_words", "word_chars BETWEEN 3 * n_words AND 10 * n_words"),
    }


#: Rules are written to vote against clear cases only. So of the good
#: documents, each may accuse one in a hundred at most.
MOST_FALSE = 0.01
GOOD = "good"


@dataclass
class VoteModel:
    """What the votes tell.

    Bad documents are bad in different ways, and one kind shows few of the
    other kinds' traits.  So there is a class of bad documents for each rule
    besides the good ones.  ``share[c]`` is how many documents class ``c`` has,
    ``against[c][rule]`` how likely the rule, if it votes, votes against one.
    """

    share: dict[str, float]
    against: dict[str, dict[str, float]]

    @classmethod
    def start(cls, rules: list[str]) -> VoteModel:
        share = {GOOD: 0.9} | {r: 0.1 / len(rules) for r in rules}
        against = {c: {r: 0.002 if c == GOOD else 0.9 if c == r else 0.1 for r in rules} for c in share}
        return cls(share, against)

    def likelihoods(self, votes: Sequence[int], rules: list[str]) -> dict[str, float]:
        """How likely each class is to be met with these votes.  An abstention
        tells nothing."""
        out = dict(self.share)
        for name, chance in self.against.items():
            for rule, vote in zip(rules, votes):
                if vote:
                    out[name] *= chance[rule] if vote < 0 else 1 - chance[rule]
        return out

    def p_good(self) -> Column:
        """The probability that a document is good, given its votes, which are
        columns with the rules' names."""
        odds = F.lit(0.0)
        for name, chance in self.against.items():
            if name != GOOD:
                score = F.lit(math.log(self.share[name] / self.share[GOOD]))
                for rule, p in chance.items():
                    q = self.against[GOOD][rule]
                    against, in_favour = math.log(p / q), math.log((1 - p) / (1 - q))
                    score = score + F.when(F.col(rule) == -1, against).when(F.col(rule) == 1, in_favour).otherwise(0.0)
                odds = odds + F.exp(score)
        return 1 / (1 + odds)


def fit_votes(votes: DataFrame, rules: list[str], rounds: int = 50) -> VoteModel:
    """Estimate the classes' shares and the rules' accuracies from the votes
    alone, by expectation maximisation, with no labels.

    All documents count.  Spark sums them up by their combination of votes;
    there are ``3 ** len(rules)`` combinations at most, 2,187 for seven rules,
    however many documents there are.  The rounds go over that small table.
    Without documents, the model stays at its start.
    """
    table = [(row[:-1], row[-1]) for row in votes.groupBy(*rules).agg(F.count("*")).collect()]
    total = sum(n for _, n in table)
    model = VoteModel.start(rules)
    for _ in range(rounds if total else 0):
        # Half a made-up vote each way keeps all chances above zero.
        size = dict.fromkeys(model.share, 1.0)
        cast = {name: {r: {-1: 0.5, 1: 0.5} for r in rules} for name in size}
        for each, n in table:
            likely = model.likelihoods(each, rules)
            scale = n / sum(likely.values())
            for name, p in likely.items():
                size[name] += p * scale
                for rule, vote in zip(rules, each):
                    if vote:
                        cast[name][rule][vote] += p * scale
        share = {name: n / sum(size.values()) for name, n in size.items()}
        against = {name: {r: v[-1] / (v[-1] + v[1]) for r, v in by.items()} for name, by in cast.items()}
        against[GOOD] = {r: min(MOST_FALSE, p) for r, p in against[GOOD].items()}
        moved = abs(share[GOOD] - model.share[GOOD])
        model = VoteModel(share, against)
        if moved < 1e-6:
            break
    return model


def judge_measures(
    measures: DataFrame, rules: dict[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """``measures`` with the probability ``p_good`` that each document is of
    good quality, and ``good``, whether it is at least ``threshold``.

    On an empty or very short document all rules abstain, so it is as likely
    good as any.  The rows are read twice: to fit the rules' accuracies, and to judge.
    """
    rules = default_rules() if rules is None else rules
    names = {name: f"_vote_{name}" for name in rules}
    votes = measures.select("*", *[vote.alias(names[name]) for name, vote in rules.items()])
    judged = votes.withColumn("p_good", fit_votes(votes, list(names.values())).p_good())
    return judged.withColumn("good", F.col("p_good") >= threshold).drop(*names.values())

