"""Exact ranking of documents for many queries at once, by the words they share.

Queries and documents are both arranged in trees.  A node holds, for each term, the largest weight
that any of its queries gives it, or the largest share that any of its documents makes of it.  The
product of two nodes bounds every score between them, so where it is below the weakest score that
the node's queries still keep, all those pairs are skipped.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.tables import few_rows, stored
from tablewright.sources.tables import read_table

#: Letters, digits and all characters beyond ASCII, as bytes.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: How far a document's length lowers its scores, in percent.
LENGTH_PERCENT = 75
#: Queries and different terms that are searched for in one go; a single query may have more terms.
QUERIES, TERMS = 1000, 8192
#: Numbers in the table of documents that a task searches at once, and rows in a leaf of a tree.
CELLS, LEAF = 1 << 22, 16
#: One in so many documents is ranked first, to begin with scores that are hard to beat.
FIRST = 50


def count_terms(text: str | None) -> Counter:
    """How often each term stands in a text, A-Z in lower case."""
    return Counter(match.group() for match in TERM.finditer((text or "").encode().lower()))


@dataclass
class Node:
    """Rows of a table of numbers, their largest value in each column, and the parts they split into."""

    rows: np.ndarray
    peak: np.ndarray
    parts: list[Node] = field(default_factory=list)


def grow_tree(table: np.ndarray, rows: np.ndarray) -> Node:
    """Split rows again and again at the middle of the column in which they differ most."""
    if len(rows) <= LEAF:
        return Node(rows, table[rows].max(axis=0))
    own = table[rows]
    order = np.argsort(own[:, (own.max(axis=0) * own.std(axis=0)).argmax()], kind="stable")
    middle = len(rows) // 2
    parts = [grow_tree(table, rows[order[:middle]]), grow_tree(table, rows[order[middle:]])]
    return Node(rows, np.maximum(parts[0].peak, parts[1].peak), parts)


class Ranking:
    """The best documents for each query among those seen, as heaps of (score, -document)."""

    def __init__(self, weakest: np.ndarray, keep: int):
        self.weakest, self.keep = weakest.copy(), keep
        self.best: list[list[tuple[int, int]]] = [[] for _ in weakest]

    def search(self, weights: np.ndarray, queries: Node, shares: np.ndarray, docs: Node,
               ids: list[int]) -> None:
        """Add all documents below one node that the queries below another rank high enough."""
        pairs = [(queries, docs)]
        while pairs:
            one, other = pairs.pop()
            if one.peak @ other.peak < self.weakest[one.rows].min():
                continue
            if one.parts and (len(one.rows) >= len(other.rows) or not other.parts):
                pairs += [(part, other) for part in one.parts]
            elif other.parts:
                # The part that promises more is searched first, as it raises the bar for the other.
                pairs += [(one, part) for part in sorted(
                    other.parts, key=lambda part: float(one.peak @ part.peak))]
            else:
                scores = weights[one.rows] @ shares[other.rows].T
                high = scores >= self.weakest[one.rows][:, None]
                for row, column in zip(*np.nonzero(high), strict=True):
                    self.add(int(one.rows[row]), int(scores[row, column]), ids[other.rows[column]])

    def add(self, query: int, score: int, doc: int) -> None:
        best = self.best[query]
        if len(best) < self.keep:
            heappush(best, (score, -doc))
        else:
            heappushpop(best, (score, -doc))
        if len(best) == self.keep:
            self.weakest[query] = max(self.weakest[query], best[0][0])


def query_blocks(queries: DataFrame) -> Iterator[dict[int | None, Counter]]:
    """The terms of each query, for a limited number of queries at a time."""
    block: dict[int | None, Counter] = {}
    known: set[bytes] = set()
    rows = queries.select("item_id", "text").distinct().orderBy("item_id", F.xxhash64("text"))
    for row in rows.toLocalIterator():
        terms = count_terms(row.text)
        full = len(block) >= QUERIES or len(known) + len(terms) > TERMS
        if full and block and row.item_id not in block:
            yield block
            block, known = {}, set()
        block[row.item_id] = block.get(row.item_id, Counter()) + terms
        known |= terms.keys()
    if known:
        yield block


def rank_documents(docs: DataFrame, queries: DataFrame, keep: int = 10) -> DataFrame:
    """The ``keep`` best rows of ``docs`` (``doc_id``, ``text``) for each query.

    ``queries`` has ``item_id`` and ``text``.  Returns ``item_id``, ``rank`` (from 1), ``doc_id``
    and ``score``, a whole number above 0 that grows with the query's terms in a document, the more
    the rarer they are among all documents and the shorter the document is.  Equal scores rank by
    ``doc_id``.  Null and empty texts match nothing, and documents without an id aren't ranked.
    Repeated documents are ranked each on their own; equal queries count once, and different texts
    under one ``item_id`` are one query.  Without documents or queries the result is empty.
    """
    found = [rank_block(docs, block, keep) for block in query_blocks(queries)]
    result = docs.sparkSession.createDataFrame(
        [], "item_id long, rank int, doc_id long, score long")
    for part in found:
        result = result.union(part)
    return result


def rank_block(docs: DataFrame, block: dict[int | None, Counter], keep: int) -> DataFrame:
    """The best documents for the queries in ``block``, which every task holds."""
    terms = {term: at for at, term in enumerate(sorted(set().union(*block.values())))}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows = []
            for doc, text in zip(*batch.columns, strict=True):
                counts = count_terms(text.as_py())
                held = [(terms[term], n) for term, n in counts.items() if term in terms]
                rows.append((doc.as_py(), counts.total(), [at for at, _ in held],
                             [n for _, n in held]))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.list_(pa.int32())),
                 pa.array(columns[3], pa.list_(pa.int64()))],
                names=["doc_id", "length", "terms", "counts"])

    indexed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        index, "doc_id long, length long, terms array<int>, counts array<long>"), "terms")
    documents, length = indexed.filter("length > 0").agg(
        F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(1))).first()
    holders = dict(indexed.select(F.explode("terms").alias("term")).groupBy("term").count().collect())

    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(at, 0) + 1)))
                       for at in range(len(terms))])
    weights = np.zeros((len(block), len(terms)), np.int64)
    for row, counts in enumerate(block.values()):
        for term, n in counts.items():
            weights[row, terms[term]] = n * weight[terms[term]]
    # No share reaches a million, so these sums are exact as doubles, which multiply much faster.
    if int(weights.sum(axis=1).max()) * 1_000_000 < 1 << 53:
        weights = weights.astype(np.float64)
    items = list(block)
    # A document's length against the average, in percent, without which the rest stays as it is.
    burden = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * length * {documents}L) "
                    f"div {length}L").alias("burden")
    ranked = indexed.filter("size(terms) > 0 and doc_id is not null").select(
        "doc_id", burden, "terms", "counts")

    def search(rows: DataFrame, weakest: np.ndarray) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = grow_tree(weights, np.arange(len(weights)))
            ranking = Ranking(weakest, keep)
            for batch in batches:
                for start in range(0, len(batch), max(1, CELLS // len(terms))):
                    part = batch.slice(start, max(1, CELLS // len(terms)))
                    shares = term_shares(part, weights)
                    ranking.search(weights, queries, shares,
                                   grow_tree(shares, np.arange(len(part))),
                                   part.column(0).to_pylist())
            best = [(items[query], -doc, score) for query, heap in enumerate(ranking.best)
                    for score, doc in heap]
            columns = list(zip(*best, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                             names=["item_id", "doc_id", "score"])

        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        return (rows.mapInArrow(run, "item_id long, doc_id long, score long")
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)
                .select("item_id", "rank", "doc_id", "score"))

    # Every score counts from 1.  Those of some documents then show what the last rank needs.
    weakest = np.ones(len(items), np.int64)
    first = ranked.filter(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST)) == 0)
    reached = dict(search(first, weakest).filter(F.col("rank") == keep)
                   .select("item_id", "score").collect())
    return search(ranked, np.array([reached.get(item, 1) for item in items], np.int64))


def term_shares(part: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """What each term adds to each document's scores for a weight of 1, of the weights' type."""
    burden, (terms, counts) = part.column(1).to_numpy(), part.columns[2:]
    row = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
    many = counts.flatten().to_numpy()
    shares = np.zeros((len(part), weights.shape[1]), weights.dtype)
    shares[row, terms.flatten().to_numpy()] = (1_000_000_000 * many) // (
        1000 * many + 8 * burden[row])
    return shares


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
