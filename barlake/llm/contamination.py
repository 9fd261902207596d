"""Benchmark passages in documents by a prefix-filtered join, in DataFrame functions throughout.

Every item of a benchmark is cut into overlapping windows of words.  A document that holds a
window holds all its shingles, so looking for one of them is enough: its prefix, the one
that the documents hold least often.  Windows with a shingle that no document holds are
dropped at once.  Where a document has a prefix, the window's place follows from it; if the
window fits there, the words are compared one by one.

The documents are read twice: to count the shingles of the benchmark, and to look for the
prefixes.  Both times a table of bits, of bounded size, tells most other words apart.
Texts are cut into blocks for that, so a row never carries more than a few dozen words,
however long its text is.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import kept

#: Words of a window; an item of fewer words is one window.
WINDOW = 10
#: Words of a shingle; a window of fewer words is one shingle.
SHINGLE = 3
#: Places of a text that are looked at together.
BLOCK = 64
#: Bits of the table that is sent to tasks, as powers of two: 4 MB at most.
LEAST_BITS, MOST_BITS = 16, 25
#: Windows that are sent to every task; more are joined by a shuffle.
SENT_WINDOWS = 200_000

_LETTERS = string.ascii_lowercase + string.digits
_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words_of(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case; none for null."""
    plain = F.translate(text, string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + " " * len(_SEPARATORS))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def _places(texts: DataFrame, window: int) -> DataFrame:
    """A row for every word of ``all``, or one where there is none; the other columns of ``texts`` stay.

    Adds ``at``, the word's place, ``n_words`` of the text, and ``around``, the words around it
    from place ``first`` on: ``window - 1`` before it and ``window`` after it, as far as there are any.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - 1, F.lit(0)), F.lit(BLOCK))
    first = lambda start: F.greatest(start - (window - 1), F.lit(0))
    blocks = F.transform(starts, lambda start: F.struct(
        start.alias("start"), first(start).alias("first"), F.slice("all", first(start) + 1, BLOCK + 2 * window).alias("around")
    ))
    others = [c for c in texts.columns if c != "all"]
    blocks = texts.withColumn("n_words", F.size("all")).select(*others, "n_words", F.inline(blocks))
    last = F.greatest(F.least(F.col("start") + BLOCK, "n_words") - 1, F.lit(0))
    return blocks.select(*others, "n_words", "first", "around", F.explode(F.sequence("start", last)).alias("at"))


def _shingle(words: Column, at: Column, size: int) -> Column:
    """The shingle of ``size`` words from a place on as a hash; null where the words end before."""
    return F.when(at + size <= F.size(words), F.xxhash64(F.lit(size), *(F.get(words, at + k) for k in range(size))))


def _windows(items: DataFrame, window: int) -> DataFrame:
    """words, items: every distinct window and the sorted ids of the items that hold it."""
    rows = items.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text").cast("string")).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (window - 1), F.lit(1)))
    rows = rows.where(F.size("all") > 0).select("item", "all", F.explode(starts).alias("start"))
    return rows.groupBy(F.slice("all", F.col("start"), window).alias("words")).agg(F.collect_set("item").alias("items"))


def _with_shingles(windows: DataFrame) -> DataFrame:
    """A row for each shingle of each window: adds shingle, size and offset."""
    size = F.least(F.size("words"), F.lit(SHINGLE))
    rows = windows.select("*", size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("offset"))
    shingle = F.coalesce(*(F.when(F.col("size") == k, _shingle(F.col("words"), F.col("offset"), k)) for k in range(1, SHINGLE + 1)))
    return rows.withColumn("shingle", shingle)


class _Lookup:
    """Finds places in texts that hold one of the given shingles, or seldom another."""

    def __init__(self, shingles: DataFrame) -> None:
        n, self.sizes = shingles.agg(F.count("*"), F.sort_array(F.collect_set("size"))).first()
        self.bits = min(MOST_BITS, max(LEAST_BITS, (32 * n).bit_length()))
        cell, bit = self._place(F.col("shingle"))
        filled = shingles.groupBy(cell.alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
        cells = shingles.sparkSession.range(1 << (self.bits - 5)).join(filled, "id", "left")
        cells = cells.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("cells"))
        self.table = cells.select(F.col("cells.bits")).scalar()

    def _place(self, shingle: Column) -> tuple[Column, Column]:
        """Cell and bit of a shingle; a cell has 32 bits."""
        place = F.shiftrightunsigned(shingle, 64 - self.bits)
        return F.shiftrightunsigned(place, 5), place.bitwiseAND(31).cast("int")

    def shingles(self, words: Column, at: Column) -> list[Column]:
        """Those shingles from a place on that may be among the given ones, null otherwise."""
        found = []
        for size in self.sizes:
            shingle = _shingle(words, at, size)
            cell, bit = self._place(shingle)
            found.append(F.when(F.getbit(F.get(self.table, cell.cast("int")), bit) == 1, shingle))
        return found


def _sent_if_few(windows: DataFrame) -> DataFrame:
    return F.broadcast(windows) if windows.limit(SENT_WINDOWS + 1).count() <= SENT_WINDOWS else windows


def _prefixes(docs: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """words, items, shingle, size, offset: each window that may occur, with its rarest shingle."""
    shingles = kept(_with_shingles(windows))
    lookup = _Lookup(shingles)
    if not lookup.sizes:
        return shingles
    places = _places(docs.select(words_of(F.col("text")).alias("all")), window)
    found = lookup.shingles(F.col("around"), F.col("at") - F.col("first"))
    held = places.where(F.coalesce(*found).isNotNull()).select(F.explode(F.array_compact(F.array(*found))).alias("shingle"))
    counted = shingles.join(held.groupBy("shingle").agg(F.count("*").alias("n")), "shingle", "left")
    rarest = F.min_by(F.struct("shingle", "size", "offset"), F.struct("n", "shingle", "offset")).alias("rarest")
    best = counted.groupBy("words").agg(F.any_value("items").alias("items"), F.count_if(F.col("n").isNull()).alias("missing"), rarest)
    return kept(best.where("missing = 0").select("words", "items", "rarest.*"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit, items, spans.

    ``items`` has item_id and text.  Spans are the places of all windows found, as
    struct(start, end) in words, ``end`` exclusive; n_hit counts the words inside any of
    them, and items lists the ids of the items they belong to, sorted as strings.  Null and
    wordless texts match nothing.  Repeated rows are treated alike, and rows that share a
    doc_id one by one.  An item without an id marks words but is not listed.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    prefixes = _prefixes(docs, _windows(items, window), window)
    lookup = _Lookup(prefixes)

    # One row for every document, at its first word, and one for every place of a prefix.
    rows = _places(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("all")), window)
    at, before = F.col("at"), F.greatest(F.col("at") - (window - 1), F.lit(0))
    found = lookup.shingles(F.col("around"), at - F.col("first")) or [F.lit(None).cast("long")]
    some = F.coalesce(*found).isNotNull()
    rows = kept(rows.where((at == 0) | some).select(
        "row", "doc_id", "at", "n_words", F.when(some, F.array_compact(F.array(*found))).alias("shingles"),
        before.alias("before"), F.when(some, F.slice("around", before - F.col("first") + 1, 2 * window)).alias("near"),
    ))

    places = rows.select("row", "at", "n_words", "before", "near", F.explode("shingles").alias("shingle")).join(_sent_if_few(prefixes), "shingle")
    start, size = F.col("at") - F.col("offset"), F.size("words")
    fits = (start >= 0) & (start + size <= F.col("n_words"))
    same = F.slice("near", F.when(fits, start - F.col("before")).otherwise(0) + 1, size) == F.col("words")
    hits = places.where(fits & same).groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct(start.alias("start"), (start + size).alias("end")))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    none = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("spans", none, lambda state, span: F.struct(
        F.greatest(state["upto"], span["end"]).alias("upto"), (state["n"] + span["end"] - F.greatest(span["start"], F.least(state["upto"], span["end"]))).alias("n")
    ), lambda state: state["n"])
    return rows.where("at = 0").join(hits, "row", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
    )
