"""Shards that all hold the same mixture of sources.

Rows of each source are shuffled with a seed and ranked; a row's fractional rank says how far down
its source it stands.  Sorting all rows by fractional rank interleaves the sources in proportion,
so cutting that order into equal ranges gives every shard the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import stored, text_key
from tablewright.operators.identity import assign_ids
from tablewright.sources.tables import read_table


def interleave_shards(rows: DataFrame, key: str, stratum: str, shards: int,
                      seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Shard sizes differ by one row at most, and each shard's share of a stratum by about one row.
    The order depends on ``key``, ``stratum`` and ``seed`` only; a null stratum is a stratum of its
    own, and rows that repeat a key each get their own slot.  An empty table stays empty.  Columns
    that are already named ``shard`` or ``slot`` are replaced.  Rows are sorted twice, so pass only
    the columns that the result needs.  Both sorts are spread over range partitions: a stratum with
    a third of all rows spans many tasks.
    """
    kept = rows.drop("shard", "slot").columns
    own = rows.select(F.struct(*kept).alias("row"), text_key(stratum).alias("stratum"),
                      F.xxhash64(F.lit(seed), F.col(key)).alias("shuffled"),
                      F.col(key).alias("key"))
    ranked = assign_ids(own, "rank", ["stratum", "shuffled", "key"])
    counts = ranked.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"),
                                           F.min("rank").alias("first"))
    strata = stored(counts, "strata")
    total = strata.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    mixed = ranked.join(strata, "stratum").withColumn(
        "depth", (F.col("rank") - F.col("first") + 0.5) / F.col("n"))
    place = F.col("place") - 1
    ordered = assign_ids(mixed.select("depth", "stratum", "shuffled", "key", "row"), "place",
                         ["depth", "stratum", "shuffled", "key"])
    shard = F.expr(f"(place - 1) * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (ordered.withColumn("shard", shard).withColumn("slot", place - first)
            .select("row.*", F.col("shard").cast("int").alias("shard"), "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to ``path``/shard=<number>, its rows in slot order."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, root: str, shards: int = 24, seed: int = 0) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text.

    ``size`` is the UTF-8 bytes of the text (none if null) plus 8 for the id.  The law that shards
    keep is ``rows``: their counts differ by one at most.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return interleave_shards(docs, "doc_id", "source", shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
