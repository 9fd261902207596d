"""Items whose prices move together, found without comparing all pairs.

1. An item's price is read every quarter of an hour; its moves are the log changes.
2. Random directions cut the space of moves in two.  On which side of each an item lies is
   its *signature*: items that move alike agree in most places, whatever the size of their moves.
3. Signatures are split into bands.  Items that agree in a whole band are candidates;
   those whose signatures differ too much overall are dropped.
4. The correlation of the pairs that remain is computed in full.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.operators.points import priced_bars
from barlake.schema import ITEM_TAG
from barlake.session import batch_bytes, checkpoint_root

QUARTER_SECONDS = 900
MIN_CORRELATION = 0.9
#: Items with fewer bars are left out.
MIN_BARS = 10
#: Chance to find a pair that is correlated no more than it must be; closer pairs have a better one.
RECALL = 0.995

#: Quarters whose random directions are held at once, and numbers of an item table held at once.
_BLOCK, _CELLS = 2048, 2_000_000
#: Bytes of the items' prices that a worker is given at once; an item's own prices are never cut.
_BATCH_BYTES = 16_000_000


def bands_for(items: int, min_correlation: float) -> tuple[int, int]:
    """(bits, bands): bits grow with the number of items, so unrelated ones rarely share a band; bands keep the recall."""
    bits = min(max(8, math.ceil(math.log2(items + 1))), 62)
    agree = 1 - math.acos(min_correlation) / math.pi
    return bits, math.ceil(math.log(1 - RECALL) / math.log1p(-(agree**bits)))


def _moves(frame: pd.DataFrame, start: int, quarters: int) -> np.ndarray:
    """A row for each item: log changes from quarter to quarter, less their mean, scaled to length 1.

    Items that never move, or always by the same, get a row of zeros.
    """
    prices = np.empty((len(frame), quarters))
    for row, (first, at, seen) in enumerate(zip(frame["first"], frame["at"], frame["prices"], strict=True)):
        prices[row] = np.repeat(np.concatenate([[first], seen]), np.diff(np.concatenate([[0], at - start, [quarters]])))
    moves = prices[:, 1:] / prices[:, :-1]
    del prices
    np.log(moves, out=moves)
    spread = np.linalg.norm(moves, axis=1, keepdims=True)
    if quarters > 1:
        moves -= moves.mean(axis=1, keepdims=True)
    length = np.linalg.norm(moves, axis=1, keepdims=True)
    moves /= np.where(length > 1e-9 * spread, length, np.inf)
    return moves


def _sign(first: int, quarters: int, bits: int, bands: int):
    """A function that gives items their scaled moves and the bands of their signatures."""

    def sign(frames):
        step = max(1, _CELLS // max(quarters, bits * bands))
        for frame in frames:
            for start in range(0, len(frame), step):
                part = frame.iloc[start : start + step]
                moves = _moves(part, first, quarters)
                part, moves = part[moves.any(axis=1)], moves[moves.any(axis=1)]
                if part.empty:
                    continue
                sides = np.zeros((len(part), bits * bands))
                for block in range(0, quarters - 1, _BLOCK):
                    some = moves[:, block : block + _BLOCK]
                    # Seeded by place, so every task draws the same directions.
                    sides += some @ np.random.default_rng(block).standard_normal((some.shape[1], bits * bands))
                keys = (sides > 0).reshape(-1, bands, bits) @ (1 << np.arange(bits, dtype=np.int64))
                yield pd.DataFrame({ITEM_TAG: part[ITEM_TAG], "moves": list(moves), "signature": list(keys)})
                del moves

    return sign


def _sum(values: Column, zero: Column) -> Column:
    return F.aggregate(values, zero, lambda total, x: total + x)


def comoving_items(merged: DataFrame, min_correlation: float = MIN_CORRELATION) -> DataFrame:
    """``item_a, item_b, correlation`` of the pairs of items whose moves correlate at least so much.

    Moves are the log changes of an item's price between the ends of UTC quarter-hours, from
    the first priced bar of all items to the last.  Between its bars an item keeps its price;
    before its first it has that bar's.  Items with fewer than :data:`MIN_BARS` bars, and
    those that never move, have no pairs.  ``item_a`` sorts first as text.

    Every returned correlation is exact.  A pair at the limit is missed with a chance of
    less than a hundredth, and closer ones less often.
    """
    checkpoint_root(merged.sparkSession)
    quarter = F.floor(F.unix_seconds("_time") / QUARTER_SECONDS)
    ends = priced_bars(merged).groupBy(ITEM_TAG, quarter.alias("at")).agg(
        F.max_by("price", "_time").alias("price"), F.min_by("price", "_time").alias("first"), F.count("*").alias("bars")
    )
    # An item has one entry for each quarter of the bucket's span at most.
    items = ends.groupBy(ITEM_TAG).agg(
        F.min_by("first", "at").alias("first"), F.array_sort(F.collect_list(F.struct("at", "price"))).alias("ends"), F.sum("bars").alias("bars")
    )
    items = items.select(ITEM_TAG, "first", F.col("ends.at").alias("at"), F.col("ends.price").alias("prices"), "bars").checkpoint()
    enough = F.col("bars") >= MIN_BARS
    first, last, n = items.agg(F.min(F.array_min("at")), F.max(F.array_max("at")), F.count_if(enough)).first()
    first, quarters = first or 0, last - first + 1 if n else 1

    bits, bands = bands_for(n, min_correlation)
    with batch_bytes(merged.sparkSession, _BATCH_BYTES):
        signed = items.where(enough).drop("bars").mapInPandas(
            _sign(first, quarters, bits, bands), f"{ITEM_TAG} string, moves array<double>, signature array<long>"
        ).checkpoint()
    places = signed.select(ITEM_TAG, "signature", F.posexplode("signature").alias("band", "key"))
    one, other = (places.toDF(f"item_{x}", f"signature_{x}", "band", "key") for x in "ab")
    # Bits in which a pair at the limit may differ: what is expected, and five standard deviations.
    differ = math.acos(min_correlation) / math.pi
    most = bits * bands * differ + 5 * math.sqrt(bits * bands * differ * (1 - differ))
    differing = _sum(F.zip_with("signature_a", "signature_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0))
    pairs = one.join(other, ["band", "key"]).where((F.col("item_a") < F.col("item_b")) & (differing <= most)).select("item_a", "item_b").distinct()

    moves_a, moves_b = (signed.select(F.col(ITEM_TAG).alias(f"item_{x}"), F.col("moves").alias(f"moves_{x}")) for x in "ab")
    correlation = _sum(F.zip_with("moves_a", "moves_b", lambda x, y: x * y), F.lit(0.0))
    found = pairs.join(moves_a, "item_a").join(moves_b, "item_b").select("item_a", "item_b", correlation.alias("correlation"))
    return found.where(F.col("correlation") >= min_correlation)
