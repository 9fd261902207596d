"""Document quality by weak supervision, in DataFrame functions throughout.

Some rules are fixed limits: a document that breaks one is rejected.  The others vote
that a document is good or bad, or abstain.  No vote is trusted by itself: expectation-
maximisation estimates from all documents how often each rule is right, given how the
rules agree, and a document is kept when its posterior probability of being good is at
least one half.  Only the counts of vote patterns reach the driver, at most one for each
combination of votes.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import kept

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
#: Share of all words that may lie in repeated windows, in percent.
MAX_REPEATED = 30

#: Each rule's condition for a vote, over the columns of :func:`measure`.
BAD_RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "marks": "n_marks > 0.1 * word_chars",
    "repeats": "n_repeat_words > 0.3 * n_words",
    "lines": "n_dup_lines > 0.4 * n_lines",
    "capitals": "n_capitals > 0.2 * word_chars",
    "length": "word_chars < 3 * n_words or word_chars > 9 * n_words",
    "narrow": "n_words between 50 and 2000 and n_distinct < 0.3 * n_words",
}
GOOD_RULES = {
    "varied": "n_distinct >= 0.5 * n_words",
    "plain": "n_symbols = 0 and word_chars between 4 * n_words and 8 * n_words",
}
#: How often a rule of either kind is taken to be right before the documents are seen.
BAD_PRIOR, GOOD_PRIOR = 0.95, 0.7


def _without(text: str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: str) -> Column:
    """Words that lie in a window of :data:`WINDOW` words which the document holds twice or more."""
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))
    )
    return F.when(F.size(words) > WINDOW, windows).otherwise(F.array().cast("array<bigint>"))


def _equals_at(window: Column, place: Column) -> Column:
    """Whether the ordered windows hold the same one at another place."""
    return F.coalesce(F.get("_ordered", place)["h"] == window["h"], F.lit(False))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of its whole text; a null text counts as empty.

    Words are runs of characters other than :data:`SPACE`.
    """
    rows = docs.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = rows.withColumn("_words", F.array_remove(F.split("_text", f"[{SPACE}]+"), ""))
    rows = rows.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
    rows = rows.withColumn("_windows", _repeated_words("_words"))
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_distinct": F.size(F.array_distinct("_words")).cast("long"),
        "word_chars": F.length(F.translate("_text", SPACE, "")).cast("long"),
        "n_symbols": _without("_text", SYMBOLS).cast("long"),
        "n_marks": _without("_text", string.punctuation).cast("long"),
        "n_capitals": _without("_text", string.ascii_uppercase).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_repeats": F.size(F.array_distinct("_windows")) < F.size("_windows"),
    })
    # Windows in order of their hash: those equal to a neighbour occur twice or more.
    ordered = F.when(F.col("_repeats"), F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("_ordered", ordered)
    twice = F.filter("_ordered", lambda a, k: _equals_at(a, k - 1) | _equals_at(a, k + 1))
    rows = rows.withColumn("_starts", F.sort_array(F.transform(twice, lambda a: a["i"])))
    covered = F.zip_with(
        "_starts", F.slice("_starts", F.lit(2), F.size("_starts")), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW))
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    rows = rows.withColumn("n_repeat_words", F.when(F.col("_repeats"), total).otherwise(F.lit(0).cast("long")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return rows.withColumn("base_failed", failed).drop("_text", "_words", "_lines", "_windows", "_repeats", "_ordered", "_starts")


def _votes() -> Column:
    cases = [F.when(F.expr(rule), -1).otherwise(0) for rule in BAD_RULES.values()]
    cases += [F.when(F.expr(rule), 1).otherwise(0) for rule in GOOD_RULES.values()]
    return F.array(*cases)


def _log_odds(accuracy: float) -> float:
    return math.log(accuracy / (1 - accuracy))


def estimate_accuracies(patterns: list[tuple[list[int], int]], rounds: int = 50) -> list[float]:
    """How often each rule's votes are right, from (votes, number of documents) pairs.

    Each rule's prior weighs as much as its votes, so rules that stand alone keep it.
    """
    prior = [BAD_PRIOR] * len(BAD_RULES) + [GOOD_PRIOR] * len(GOOD_RULES)
    accuracy = list(prior)
    for _ in range(rounds):
        right, cast = [p * 1.0 for p in prior], [1.0] * len(prior)
        for votes, n in patterns:
            good = 1 / (1 + math.exp(-sum(v * _log_odds(a) for v, a in zip(votes, accuracy, strict=True))))
            for k, v in enumerate(votes):
                if v:
                    right[k] += n * ((good if v > 0 else 1 - good) + prior[k])
                    cast[k] += 2 * n
        accuracy = [min(0.99, max(0.05, r / c)) for r, c in zip(right, cast, strict=True)]
    return accuracy


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with quality (posterior probability of being good) and kept.

    Its rows are read twice, so pass a stored table.
    """
    voted = measured.withColumn("_votes", _votes())
    patterns = [(row["_votes"], row["count"]) for row in voted.groupBy("_votes").count().collect()]
    odds = [_log_odds(a) for a in estimate_accuracies(patterns)]
    total = sum((F.get("_votes", F.lit(k)) * weight for k, weight in enumerate(odds)), F.lit(0.0))
    judged = voted.withColumn("quality", 1 / (1 + F.exp(-total)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop("_votes")


def score_documents(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns ``keep``, its measures, quality and kept.

    ``docs`` needs ``text``.  Null, empty and short texts fail the fixed limits.  Repeated
    rows are judged alike, and an empty table gives an empty result.
    """
    return judge(kept(measure(docs.select(*keep, "text")).drop("text")))
