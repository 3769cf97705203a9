"""Mixing documents to target weights over a tree of domains, languages and sources.

A token budget flows down the tree.  At each node it is split among the children by weight; a child
that can't use its share (it has too few tokens, even repeated) leaves the rest to its siblings.
A node never gets more than its whole subtree can use, so a shortage reaches the siblings of an
ancestor only when a node's own children are all exhausted.  Each leaf then reads its documents in
seeded epochs, every epoch in an order of its own, until its budget is spent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.tables import stored, text_key
from tablewright.sources.tables import read_table

#: Words of a text; the default token count.
WORDS = r"[^\x20\x09-\x0D]+"
#: Documents in a bucket of a leaf's shuffled order, about.
BUCKET_ROWS = 4096

#: Groups of sources that share a target.  Sources not listed are "other".
DOMAINS = {"crawl": ["src0", "src1", "src2", "src3"],
           "forums": ["src4", "src5", "src6", "src7", "src8"],
           "reference": ["src9", "src10", "src11", "src12", "src13"]}
#: Relative weight of each value among its siblings; 1 where none is given.
WEIGHTS = {"domain": {"crawl": 4.0, "forums": 2.0, "reference": 3.0, "other": 1.0},
           "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def choose(column: Column, values: Mapping[str, object], default: object) -> Column:
    """The entry of ``values`` that ``column`` names, else ``default``."""
    chosen = F.lit(default)
    for name, value in values.items():
        chosen = F.when(column == name, F.lit(value)).otherwise(chosen)
    return chosen


def split_budget(leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]],
                 budget: float) -> DataFrame:
    """Add ``budget`` to ``leaves``, a table of ``levels`` and the tokens each can supply.

    ``leaves`` has a row per leaf with ``supply``; the sum of all budgets is ``budget``, or the
    whole supply of nodes with a positive weight if that is less.
    """
    given = {level: choose(F.col(level), {f"={k}": v for k, v in weights.get(level, {}).items()},
                           1.0).cast("double") for level in levels}
    # What lies below a weight of zero gets nothing, so no node may count on its supply either.
    for weight in given.values():
        leaves = leaves.filter(weight > 0)
    supply = leaves.agg(F.coalesce(F.sum("supply"), F.lit(0.0))).first()[0]
    above = None
    for depth, level in enumerate(levels):
        path, parent = levels[:depth + 1], levels[:depth]
        nodes = (leaves.groupBy(*path).agg(F.sum("supply").alias("supply"))
                 .withColumn("weight", given[level]).filter("supply > 0"))
        nodes = nodes.join(above, parent) if parent else nodes.withColumn(
            "budget", F.lit(float(min(supply, budget))))
        family = Window.partitionBy(*parent)
        filled = family.orderBy(F.col("supply") / F.col("weight"), level)
        # The children that fill up come first in this order.  Tokens for each unit of weight, if
        # all before a child are full, peak at the first child that doesn't fill up.
        taken = F.coalesce(F.sum("supply").over(
            filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
        above = (nodes.withColumn("rate", (F.col("budget") - taken) / open_weight)
                 .withColumn("rate", F.max("rate").over(family))
                 .select(*path, F.least("supply", F.greatest(
                     F.col("weight") * F.col("rate"), F.lit(0.0))).alias("budget")))
    return leaves.join(above, levels)


def mix(docs: DataFrame, key: str, tokens: Column, levels: Mapping[str, Column],
        weights: Mapping[str, Mapping[str, float]], budget: int | None = None,
        max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Choose rows of ``docs`` so that tokens follow ``weights``; repeated rows have equal columns.

    ``levels`` names the tree's levels from the top, each with the column that places a row in it;
    nulls are a value of their own.  ``budget`` defaults to the tokens of ``docs``.  A leaf supplies
    its tokens ``max_epochs`` times at most.  In its last epoch it gives the prefix of a seeded
    order whose tokens fit the budget; rows without tokens cost nothing and stay as long as the
    prefix reaches them.  Returns the columns of ``docs`` and ``mix_epoch``, counted from 0, in
    place of any column of that name.  Rows that repeat a key are drawn together.

    Only keys, leaves and token counts are written and sorted; ``docs`` itself is filtered where it
    is read.
    """
    docs, names = docs.drop("mix_epoch"), list(levels)
    place = {f"mix_{name}": text_key(column) for name, column in levels.items()}
    path = list(place)
    light = stored(docs.select(F.col(key).alias("key"), tokens.cast("bigint").alias("tokens"),
                               *(column.alias(name) for name, column in place.items())), "tokens")
    leaves = stored(light.groupBy(*path).agg(
        F.sum("tokens").cast("double").alias("tokens"), F.count(F.lit(1)).alias("rows"))
        .withColumn("supply", F.col("tokens") * max_epochs), "leaves")
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0.0))).first()[0]
    shares = split_budget(leaves, path, {f"mix_{name}": weights.get(name, {}) for name in names},
                          total if budget is None else budget)
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    shares = stored(shares.select(
        *path, whole.alias("epochs"), F.greatest(
            F.lit(0.0), F.col("budget") - whole * F.col("tokens")).alias("rest"),
        F.ceil(F.col("rows") / BUCKET_ROWS).alias("buckets")), "shares")

    def drawn(row_key: Column) -> Column:
        """Place in the shuffled order of the leaf's last epoch, from 0 to 1."""
        mixed = F.xxhash64(F.lit(seed), F.col("epochs"), row_key)
        return F.shiftrightunsigned(mixed, 11).cast("double") / float(1 << 53)

    # The prefix ends within one bucket of the order; only that bucket's rows are sorted.
    order = light.join(shares, path).withColumn("drawn", drawn(F.col("key"))).withColumn(
        "bucket", F.floor(F.col("drawn") * F.col("buckets")))
    buckets = order.groupBy(*path, "bucket").agg(F.sum("tokens").alias("held"),
                                                 F.first("rest").alias("rest"))
    upto = Window.partitionBy(*path).orderBy("bucket")
    last = (buckets.withColumn("end", F.sum("held").over(upto)).filter("end > rest")
            .groupBy(*path).agg(F.min(F.struct("bucket", (F.col("end") - F.col("held"))
                                               .alias("before"))).alias("last"))
            .select(*path, "last.bucket", "last.before"))
    within = Window.partitionBy(*path).orderBy("drawn")
    ends = (order.join(stored(last, "last_buckets"), [*path, "bucket"])
            .withColumn("end", F.col("before") + F.sum("tokens").over(within))
            .filter("end > rest").groupBy(*path).agg(F.min("drawn").alias("stop")))
    plan = stored(shares.join(ends, path, "left").select(
        *path, "epochs", F.coalesce("stop", F.lit(1.0)).alias("stop"), "rest"), "mixture")

    marked = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("key"),
                         *(column.alias(name) for name, column in place.items()))
    copies = F.col("epochs") + F.when((F.col("rest") > 0) & (drawn(F.col("key")) < F.col("stop")),
                                      1).otherwise(0)
    return (marked.join(plan, path).withColumn("copies", copies).filter("copies > 0")
            .select("row.*", F.explode(F.sequence(F.lit(0), (F.col("copies") - 1).cast("int")))
                    .alias("mix_epoch")))


def mix_documents(docs: DataFrame, budget: int | None = None, max_epochs: int = 4,
                  seed: int = 0) -> DataFrame:
    """``docs`` mixed by domain, language and source to the weights above, counting words."""
    domains = {source: domain for domain, sources in DOMAINS.items() for source in sources}
    levels = {"domain": choose(F.col("source"), domains, "other"),
              "lang": F.col("lang"), "source": F.col("source")}
    words = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0))
    return mix(docs, "doc_id", words, levels, WEIGHTS, budget, max_epochs, seed)


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a corpus mixed to target weights, one row for each time one is used."""
    docs = read_table(spark, root, "documents")
    return mix_documents(docs).select("doc_id", "lang", "source", "n_chars", "mix_epoch")
