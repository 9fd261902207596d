"""Secret scans that weigh how widely a candidate is spread, in DataFrame functions throughout.

Three kinds of finding count wherever they stand: assignments to names such as a password,
access keys and long hexadecimal strings.  A fourth, any long mixed string, is mostly
noise: sample keys and identifiers that everyone copies.  All candidates are counted over
the corpus by the owners, repositories and different texts that hold them.  A mixed string is
left out only when it is widely copied: :data:`COPIED_OWNERS` owners or more have it, in
:data:`COPIED_TEXTS` different texts or more.  A document that others copy stays one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import kept
from barlake.llm.text_spans import find_spans, let, rewrite_spans, running

#: Kinds in their order, with pattern, the group that holds the value, and the value's least length.
KINDS = {
    "assign": ("(?i:(?:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?)([A-Za-z0-9+/_.=-]+)", 1, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
    "mixed": (
        "(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{32,}+",
        0, 32,
    ),
}
#: What any text with a finding holds; cheap to look for.
HINTS = {
    "assign": "(?i)(?:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]",
    "access": "AKIA[A-Z0-9]{16}",
    "hex": "[0-9a-f]{24}",
    "mixed": "[A-Za-z0-9+/_-]{32}",
}
COPIED_OWNERS = 5
COPIED_TEXTS = 20
MASK = "[SECRET]"

_SECRETS = "array<struct<start:int,kind:int,end:int,owners:bigint,repositories:bigint,texts:bigint>>"


def _of_kind(text: Column, kind: str) -> Column:
    """Candidates of one kind: struct(start, kind, end, value); value is a hash."""
    pattern, group, least = KINDS[kind]
    order = F.lit(list(KINDS).index(kind)).alias("kind")
    long = F.filter(find_spans(text, pattern, group), lambda x: F.length(x["value"]) >= least)
    found = F.transform(long, lambda x: F.struct(x["start"].alias("start"), order, x["end"].alias("end"), F.sha2(x["value"], 256).alias("value")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return F.when(text.rlike(HINTS[kind]), found).otherwise(none)


def _copied(secret: Column) -> Column:
    return (secret["owners"] >= COPIED_OWNERS) & (secret["texts"] >= COPIED_TEXTS)


def _alone(secrets: Column) -> Column:
    """Findings ordered by start without the mixed ones that touch a finding of another kind."""
    mixed = lambda x: x["kind"] == list(KINDS).index("mixed")
    ends = running(F.transform(secrets, lambda x: F.when(mixed(x), -1).otherwise(x["end"])), lambda a, b: F.greatest(a, b))
    starts = F.transform(F.reverse(secrets), lambda x: F.when(mixed(x), 2**31 - 1).otherwise(x["start"]))
    starts = F.reverse(running(starts, lambda a, b: F.least(a, b)))
    near = F.arrays_zip(secrets.alias("found"), ends.alias("end"), starts.alias("start"))
    free = F.filter(near, lambda x: ~mixed(x["found"]) | ((x["end"] <= x["found"]["start"]) & (x["start"] >= x["found"]["end"])))
    return F.when(F.exists(secrets, mixed), let(free, lambda x: x["found"])).otherwise(secrets)


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "source") -> DataFrame:
    """``docs`` with ``secrets``: an array of struct(start, kind, end, owners, repositories, texts).

    Places are in code points and ``end`` is exclusive; ``kind`` counts the keys of
    :data:`KINDS`; owners, repositories and texts are how many hold the same value (a null
    owner or repository is one of them).  ``docs`` needs ``text``; a null text has no secrets.  Every row is kept, and
    rows that repeat are scanned one by one.  A mixed string inside another finding is not
    reported twice.  A column already called ``secrets`` is replaced.
    """
    text = F.col("text").cast("string")
    hint = F.coalesce(text.rlike("|".join(f"(?:{hint})" for hint in HINTS.values())), F.lit(False))
    docs = docs.drop("secrets")
    found = F.concat(*(_of_kind(text, kind) for kind in KINDS)).alias("_found")
    scanned = kept(docs.where(hint).select(F.struct("*").alias("_doc"), found, F.xxhash64(text).alias("_text"), F.monotonically_increasing_id().alias("_row")))
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col("_doc")[c].cast("string")), F.lit(""))
    hits = scanned.select("_row", "_text", name(owner).alias("owner"), name(repository).alias("repository"), F.explode("_found").alias("hit"))
    places = hits.groupBy("hit.value", "owner", "repository", "_text").count()
    spread = places.groupBy("value").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"), F.count_distinct("_text").alias("texts")
    )
    hits = hits.select("_row", "hit.*").join(spread, "value")
    hits = hits.where((F.col("kind") < list(KINDS).index("mixed")) | ~_copied(F.struct("owners", "texts")))
    secrets = hits.groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "texts"))).alias("secrets")
    )
    none = F.array().cast(_SECRETS)
    scanned = scanned.join(secrets, "_row", "left").select("_doc.*", F.coalesce(_alone(F.col("secrets")), none).alias("secrets"))
    return docs.where(~hint).withColumn("secrets", none).unionByName(scanned)


def mask_secrets(found: DataFrame) -> DataFrame:
    """The result of :func:`find_secrets` with every finding in ``text`` replaced by :data:`MASK`."""
    spans = F.transform("secrets", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(MASK).alias("replacement")))
    masked = F.when(F.size("secrets") > 0, rewrite_spans(F.col("text"), spans)).otherwise(F.col("text"))
    return found.withColumn("text", masked).drop("secrets")


def count_kind(secrets: Column, kind: str) -> Column:
    """How many findings are of a kind."""
    return F.size(F.filter(secrets, lambda x: x["kind"] == list(KINDS).index(kind))).cast("long")


def count_copied(secrets: Column) -> Column:
    """How many findings are widely copied, as sample keys and well-known digests are."""
    return F.size(F.filter(secrets, _copied)).cast("long")


def count_owned(secrets: Column) -> Column:
    """How many findings only one owner holds, which makes them look live."""
    return F.size(F.filter(secrets, lambda x: x["owners"] == 1)).cast("long")


def listed(secrets: Column) -> Column:
    """``kind:start:end`` of findings, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
