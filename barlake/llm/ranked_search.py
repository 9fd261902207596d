"""The best documents for many queries at once, by reading postings in order of impact.

A document's score for a query adds up the impacts of the terms they share.  Documents are
searched in shards of bounded size.  In a shard every term has a list of its documents,
highest impact first, and a query reads its lists from the top.  What has been read is a
document's lower bound; what the unread rest of the lists could still add gives its upper
bound.  Documents whose upper bound falls below the best found so far are dropped, and
reading goes on until the bounds of all others meet.  Every task returns its best, and the
best of those are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.components import kept

TOP = 50
#: Postings that a shard holds at most, but for a single longer document.
SHARD_POSTINGS = 2_000_000
#: Terms of queries that are searched in one pass; more queries take more passes.
QUERY_TERMS = 500_000
#: Shares of the lists that a query has read after each step.
STEPS = (1 / 32, 1 / 8, 1)

_SPACE = 32
#: ASCII letters and digits and all that is not ASCII belong to terms, A-Z in lower case.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else _SPACE for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text, in order."""
    return text.translate(_TERMS).split()


def _postings(vocabulary: dict[bytes, int]):
    """doc_id, n_terms, and the query terms of a document with how often it has them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.get
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch["text"].cast(pa.binary()):
                words = terms_of(text.as_py() or b"")
                held = np.fromiter(map(known, words, repeat(-1)), np.int32, len(words))
                term, n = np.unique(held[held >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(term)
                times.append(n)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "times"])

    return find


class _Shard:
    """Lists of a shard's documents by term, highest impact first."""

    def __init__(self, ids: np.ndarray, owner: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> None:
        order = np.lexsort((-impacts, terms))
        self.ids, self.owner, self.impacts = ids, owner[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def best(self, query: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that may be among the ``top`` best with ``least`` or more."""
        starts, ends = self.starts[query], self.starts[query + 1]
        low, held = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids), np.int64)
        alive, read = np.ones(len(self.ids), bool), starts
        for share in STEPS:
            upto = starts + np.ceil((ends - starts) * share).astype(np.int64)
            places = np.repeat(upto - np.cumsum(upto - read), upto - read) + np.arange((upto - read).sum())
            places = places[alive[self.owner[places]]]
            np.add.at(low, self.owner[places], self.impacts[places])
            read = upto
            # The next unread posting bounds what a list can add to a document not met in it yet.
            ahead = np.where(read < ends, self.impacts[np.minimum(read, len(self.impacts) - 1)], 0)
            held[:] = 0
            places = np.repeat(read - np.cumsum(read - starts), read - starts) + np.arange((read - starts).sum())
            np.add.at(held, self.owner[places], np.repeat(ahead, read - starts))
            high = low + ahead.sum() - held
            if len(low) > top:
                least = max(least, int(np.partition(low, -top)[-top]))
            alive &= high >= least
            if (low[alive] == high[alive]).all():
                break
        found = np.flatnonzero(alive & (low > 0))
        return self.ids[found], low[found]


def _first(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _search(queries: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, words: int, top: int):
    """The best documents of a task for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

        def add(part: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(part).combine_chunks()
            if not len(rows):
                return
            held = rows["terms"].chunk(0)
            owner = np.repeat(np.arange(len(rows)), held.value_lengths().to_numpy(zero_copy_only=False))
            terms, times = held.flatten().to_numpy(), rows["times"].chunk(0).flatten().to_numpy()
            length = 50 + 50 * rows["n_terms"].to_numpy() * documents // words
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[owner]))
            shard = _Shard(rows["doc_id"].to_numpy(), owner, terms, impacts, len(weights))
            for k, (_, query) in enumerate(queries):
                ids, scores = best[k]
                least = int(scores[-1]) if len(scores) == top else 1
                more = shard.best(query, top, least)
                best[k] = _first(np.concatenate((ids, more[0])), np.concatenate((scores, more[1])), top)

        part, size = [], 0
        for batch in batches:
            part.append(batch)
            size += len(batch["terms"].flatten())
            if size >= SHARD_POSTINGS:
                add(part)
                part, size = [], 0
        if part:
            add(part)
        for (item, _), (ids, scores) in zip(queries, best, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return search


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int, set[bytes]]]]:
    """Queries with their terms, in blocks of about :data:`QUERY_TERMS` terms; rows of one id are one query."""
    block: list[tuple[int, set[bytes]]] = []
    last, size = None, 0
    for item, text in items.orderBy("item_id").toLocalIterator():
        terms = set(terms_of((text or "").encode()))
        if item == last:
            block[-1][1].update(terms)
            continue
        if size >= QUERY_TERMS:
            yield block
            block, size = [], 0
        block.append((item, terms))
        last, size = item, size + len(terms)
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best of ``docs`` (doc_id, text) for each of ``items``: item_id, rank, doc_id, score.

    A term weighs more the fewer documents hold it, and counts less with each repeat and in
    longer documents; all scores are whole numbers.  Equal scores rank by doc_id.  Items
    (item_id, text) are read in blocks, so there may be any number.  Rows that share an
    item_id are one item with the terms of all; rows that share a doc_id are ranked one by
    one.  Null texts have no terms.  Rows without an id are not ranked, though such
    documents count for the weights.  Without a match an item has no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    found = None
    for block in _query_blocks(items):
        vocabulary = {term: k for k, term in enumerate(sorted(set().union(*(terms for _, terms in block))))}
        held = kept(docs.mapInArrow(_postings(vocabulary), "doc_id long, n_terms long, terms array<int>, times array<long>"))
        documents, words = held.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holders = np.zeros(len(vocabulary), np.int64)
        for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        queries = [(item, np.array(sorted(vocabulary[t] for t in terms), np.int64)) for item, terms in block if terms]
        some = held.where("doc_id is not null and size(terms) > 0")
        best = some.mapInArrow(_search(queries, weights, documents, words, top), "item_id long, doc_id long, score long")
        found = best if found is None else found.union(best)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    order = [F.desc("score"), F.col("doc_id")]
    # First within shares of an item's rows, so that no task orders what all tasks found.
    share = F.row_number().over(Window.partitionBy("item_id", F.pmod("doc_id", F.lit(64))).orderBy(*order))
    found = found.withColumn("rank", share).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return found.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
