"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again, at each node along a random direction.  Vectors near
a split go to both sides, so close pairs seldom part, and with many trees nearly every close pair
shares a leaf somewhere.  Vectors are compared within leaves only, and links are confirmed by their
cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.tables import some_rows, stored
from tablewright.sources.tables import read_table

#: Trees, vectors in a leaf on average, and share of a node's vectors that go to both sides.
TREES, LEAF, OVERLAP = 8, 1000, 0.1
#: Vectors from which the places of the splits are taken, drawn by a hash of their id.
SAMPLE = 10_000
#: Directions that each level of a tree chooses from.
CHOICES = 4
#: Vectors that a task compares at once.
BLOCK = 1000


def unit_vectors(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The rows of a list column scaled to length one in double precision."""
    lists = batch.column(column)
    matrix = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = matrix.reshape(len(lists), -1)
    # Dividing by the largest part first keeps squares from running over or vanishing.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def grow_forest(sample: np.ndarray, depth: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions for every tree, level and choice, and the bounds of their overlaps."""
    random = np.random.default_rng(seed)
    trees, width = TREES if depth else 1, sample.shape[1]
    directions = random.standard_normal((trees * depth * CHOICES, width))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    bounds = np.quantile(sample @ directions.T, [0.5 - OVERLAP / 2, 0.5 + OVERLAP / 2], axis=0)
    return (directions.reshape(trees, depth, CHOICES, width),
            bounds.reshape(2, trees, depth, CHOICES))


def find_leaves(vectors: np.ndarray, forest: tuple[np.ndarray, np.ndarray]) -> list[list[int]]:
    """The leaves of all trees that each vector is in, as numbers that differ between trees."""
    directions, bounds = forest
    trees, depth = directions.shape[:2]
    leaves: list[list[int]] = [[] for _ in vectors]
    for tree in range(trees):
        row = np.arange(len(vectors))
        node = np.full(len(vectors), tree + 1, np.uint64)
        for level in range(depth):
            reach = vectors @ directions[tree, level].T
            # The path so far decides the direction, so each node splits in its own way.
            choice = ((node * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(60)) % CHOICES
            choice = choice.astype(int)
            at = reach[row, choice]
            left = at <= bounds[1, tree, level, choice]
            right = at > bounds[0, tree, level, choice]
            row = np.concatenate([row[left], row[right]])
            node = np.concatenate([node[left] * np.uint64(2), node[right] * np.uint64(2)
                                   + np.uint64(1)])
        names = ((node * np.uint64(trees) + np.uint64(tree)).astype(np.int64)).tolist()
        for one, name in zip(row.tolist(), names, strict=True):
            leaves[one].append(name)
    return leaves


def near_vectors(vectors: DataFrame, least: float = 0.9, seed: int = 0) -> DataFrame:
    """Links between the vectors in ``vectors`` (``vec_id``, ``embedding``), and their groups.

    Two vectors are linked if a leaf holds both and their cosine is ``least`` or more.  Returns for
    every row ``vec_id``, ``n_links`` (others linked directly), ``component_id`` (the smallest id
    reachable by links) and ``kept`` (whether that is the row's own).  Vectors that are null, empty
    or zero, or hold nulls or values that aren't finite, are linked with nothing; so are vectors of
    an unusual dimension with those of another.  An empty table stays empty.

    Equal vectors are one class from the start.  The splits are fitted on ``SAMPLE`` vectors, but
    every vector is indexed and compared.  Large leaves are compared block by block, and a pair that
    shares several leaves counts in the first of them only.  So each task sends back a count for a
    vector and one link for each vector it could join, never all pairs of a group.
    """
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    classes = stored(rows.filter("sound").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "classes")
    parts = []
    for row in classes.groupBy(F.size("embedding").alias("width")).count().collect():
        depth = max(0, math.ceil(math.log2(row["count"] / LEAF)))
        same = classes.filter(F.size("embedding") == row.width)
        parts.append(compare_leaves(same, row.width, depth, least, seed))
    found = classes.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0).alias("n"))
    for part in parts:
        found = found.union(part)
    found = stored(found, "found")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.filter("a <> b").select("a", "b"))
    named = stored(classes.join(counts, "id").join(groups, "id", "left").select(
        "embedding", F.coalesce("component", "id").alias("component"),
        (F.col("others") + F.col("copies") - 1).alias("n_links")), "named")
    component = F.coalesce("component", "vec_id")
    return (rows.filter("sound").join(named, "embedding").select("vec_id", "component", "n_links")
            .union(rows.filter(~F.col("sound")).select("vec_id", F.lit(None), F.lit(0)))
            .select("vec_id", F.col("n_links").cast("bigint").alias("n_links"),
                    component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def compare_leaves(classes: DataFrame, width: int, depth: int, least: float,
                   seed: int) -> DataFrame:
    """Rows (a, b, n): links that span the groups in a leaf, and ``n`` links found for ``a``."""
    spark = classes.sparkSession
    drawn = some_rows(classes, "id", SAMPLE if depth else 1, classes.count()).select("embedding")
    sample = np.array([row.embedding for row in drawn.toLocalIterator()], np.float64)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    forest = spark.sparkContext.broadcast(grow_forest(sample, depth, seed))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = find_leaves(unit_vectors(batch, "embedding"), forest.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))],
                                             names=["id", "copies", "embedding", "leaves"])

    indexed = stored(classes.select("id", "copies", "embedding").mapInArrow(
        index, "id long, copies long, embedding array<float>, leaves array<long>"), "indexed")
    members = indexed.select("*", F.explode("leaves").alias("leaf"))
    blocks = stored(members.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int")
                                                .alias("blocks")), "leaves")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # A block meets itself and every other block of its leaf once, in the tile (low, high).
    dealt = (members.join(blocks, "leaf").withColumn("own", own)
             .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("leaf", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "own", "id", "copies", "embedding",
                     "leaves"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, []
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if start == end:
                    continue
                now = tuple(keys[start])
                if held and now != tile:
                    yield compare_tile(held, least)
                    held = []
                tile = now
                held.append(batch.slice(start, end - start))
        if held:
            yield compare_tile(held, least)

    return (dealt.repartition("leaf", "low", "high").sortWithinPartitions("leaf", "low", "high")
            .mapInArrow(compare, "a long, b long, n long"))


def compare_tile(parts: list[pa.RecordBatch], least: float) -> pa.RecordBatch:
    """Links between two blocks of a leaf, or within one."""
    rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    vectors = unit_vectors(rows, "embedding")
    leaf, low, high = (rows.column(k)[0].as_py() for k in range(3))
    own, ids, copies = (rows.column(name).to_numpy() for name in ("own", "id", "copies"))
    leaves = rows.column("leaves").to_pylist()
    earlier = [frozenset(one[:one.index(leaf)]) for one in leaves]
    one, other = np.flatnonzero(own == low), np.flatnonzero(own == high)
    linked = vectors[one] @ vectors[other].T >= least
    if low == high:
        linked = np.triu(linked, 1)
    a, b = (side[at] for side, at in zip((one, other), np.nonzero(linked), strict=True))
    # Leaves are listed in one order for every vector, so an earlier shared leaf has this pair.
    first = np.fromiter((earlier[i].isdisjoint(earlier[j]) for i, j in zip(
        a.tolist(), b.tolist(), strict=True)), bool, len(a))
    counts = (np.bincount(a[first], copies[b[first]], len(ids))
              + np.bincount(b[first], copies[a[first]], len(ids))).astype(np.int64)
    # One link for each vector that joins another group in this tile is enough for components.
    root = list(range(len(ids)))

    def top(node: int) -> int:
        while root[node] != node:
            root[node] = root[root[node]]
            node = root[node]
        return node

    joins = []
    for i, j in zip(a.tolist(), b.tolist(), strict=True):
        if (x := top(i)) != (y := top(j)):
            root[max(x, y)] = min(x, y)
            joins.append((i, j))
    counted = np.flatnonzero(counts)
    links = np.array(joins, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([ids[counted], ids[links[:, 0]]])),
         pa.array(np.concatenate([ids[counted], ids[links[:, 1]]])),
         pa.array(np.concatenate([counts[counted], np.zeros(len(links), np.int64)]))],
        names=["a", "b", "n"])


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, root, "embeddings"))
