"""Connected components of a link table, all of it on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import checkpoint_root

#: Ids that are sent to every task; more are joined by a shuffle.
SENT_IDS = 1_000_000


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so a lost executor loses nothing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def sent_if_few(ids: DataFrame) -> DataFrame:
    """Stored ids marked to be sent to every task if they are at most :data:`SENT_IDS`."""
    return F.broadcast(ids) if ids.limit(SENT_IDS + 1).count() <= SENT_IDS else ids


def _roots(parents: DataFrame) -> DataFrame:
    """(id, root) for (id, root) in which each id points at a smaller one: follows the pointers to their ends.

    Every round doubles how far a pointer reaches.
    """
    while True:
        ends = sent_if_few(parents).toDF("root", "end")
        further = parents.join(ends, "root", "left").select("id", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved"))
        further = kept(further)
        parents = further.drop("moved")
        if not further.where("moved").count():
            return parents


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (a, b) that can reach a smaller one, the smallest of which is component_id.

    An id that is the smallest of its component has no row.  Each id points at its smallest
    neighbour if that is smaller than itself, pointers are followed to their ends, and the
    links that remain between different ends are treated the same way.  At least half of
    the linked ids drop out each time.  A hub costs a partial aggregate and joins that are
    sent or can be split, never one task that holds all its neighbours.
    """
    a, b = F.col("a"), F.col("b")
    found = None
    while True:
        links = kept(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")))
        if found is not None and not links.count():
            return found.withColumnRenamed("root", "component_id")
        roots = _roots(kept(links.groupBy(a.alias("id")).agg(F.min(b).alias("root"))))
        ends = sent_if_few(roots)
        if found is None:
            found = roots
        else:
            later = ends.toDF("root", "end")
            found = kept(found.join(later, "root", "left").select("id", F.coalesce("end", "root").alias("root")).union(roots))
        links = links.join(ends.toDF("a", "end_a"), "a").join(ends.toDF("b", "end_b"), "b", "left")
        links = links.select(F.col("end_a").alias("a"), F.coalesce("end_b", "b").alias("b"))
