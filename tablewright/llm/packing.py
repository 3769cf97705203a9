"""Packing tokenized documents into fixed windows by histogram matching.

Documents become token pieces of at most one window.  Pieces are counted by size class; every way
to fill a window with up to three classes is a column of a non-negative least squares problem whose
solution says how often to use each combination.  Repeat counts are rounded down, what is left is
packed greedily, largest class first, and each piece then looks up its place by its rank within
its class.  Only the histogram (one number for each size class) reaches the driver.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.tables import few_rows, stored
from tablewright.sources.tables import read_table

#: Splits text into the pieces that byte-pair merges never cross.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: White space as the split pattern sees it, and the longest that is left to that pattern.
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
LONG_SPACE = 100_000
#: Tokens in a size class; a piece is planned as if it filled its class.
GRAIN = 8


def load_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    """The tokenizer whose merge ranks are given as lines of ``<base64 token> <id>``."""
    ranks = {base64.b64decode(token): int(number)
             for token, number in (line.split() for line in rank_lines.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of ``text``, special tokens being ordinary text.

    The split pattern overflows the stack on very long white space, so that is cut out first, at
    the places where the pattern would cut: all of it is one piece, less the last character if
    text follows.
    """
    ids, start = [], 0
    if len(text) > LONG_SPACE:
        for space in SPACE.finditer(text):
            if space.end() - space.start() > LONG_SPACE:
                end = space.end() - (space.end() < len(text))
                ids += encoding.encode_ordinary(text[start:space.start()])
                ids += encoding._encode_single_piece(text[space.start():end])
                start = end
    return ids + encoding.encode_ordinary(text[start:])


def cut_documents(docs: DataFrame, rank_file: str, window: int = 2048, end_id: int = 1,
                  keep_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``window`` tokens of each row's ``text``.

    A document's tokens are those of its text followed by ``end_id``; null and empty texts have
    just that one.  Special tokens spelled out in a text are ordinary text.  Repeated rows are cut
    each on their own; columns other than ``doc_id`` and ``text`` are ignored.  Columns: ``doc_id``,
    ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``size_class``, ``task`` and
    ``task_rank`` (place among the task's pieces of that class), and with ``keep_ids`` the ``ids``.
    """
    spark = docs.sparkSession
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    keys = docs.select("doc_id", "text")
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
              ("doc_tokens", pa.int64()), ("size_class", pa.int32()), ("task", pa.int32()),
              ("task_rank", pa.int64())] + [("ids", pa.list_(pa.int32()))] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = load_encoding(ranks.value), TaskContext.get().partitionId()
        ranked = [0] * (-(-window // GRAIN) + 1)
        for batch in few_rows(batches):
            rows, made = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encode_text(encoding, text.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    size_class = -(-len(piece) // GRAIN)
                    rows.append(row)
                    made.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids),
                                 size_class, task, ranked[size_class],
                                 *[piece.astype("int32")] * keep_ids))
                    ranked[size_class] += 1
            columns = zip(*made, strict=True) if made else [[] for _ in fields]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 *(pa.array(list(values), kind)
                   for values, (_, kind) in zip(columns, fields, strict=True))],
                names=["doc_id", *(name for name, _ in fields)])

    kind = keys.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
              "size_class int, task int, task_rank long" + ", ids array<int>" * keep_ids)
    return keys.mapInArrow(cut, schema)


def combinations(classes: int) -> list[tuple[int, ...]]:
    """Every way to fill a window of ``classes`` classes with one to three of them, largest first."""
    return ([(classes,)] + [(classes - b, b) for b in range(1, classes // 2 + 1)]
            + [(classes - b - c, b, c) for c in range(1, classes // 3 + 1)
               for b in range(c, (classes - c) // 2 + 1)])


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises ``|matrix @ x - target|``, by the active-set method."""
    x = np.zeros(matrix.shape[1])
    free: list[int] = []
    tolerance = 1e-9 * max(1.0, float(np.abs(target).sum()))
    for _ in range(3 * len(target)):
        gradient = matrix.T @ (target - matrix @ x)
        gradient[free] = -np.inf
        best = int(gradient.argmax())
        if gradient[best] <= tolerance:
            break
        free.append(best)
        while True:
            fit = np.linalg.lstsq(matrix[:, free], target, rcond=None)[0]
            if (fit > 0).all():
                break
            now = x[free]
            low = fit <= 0
            step = (now[low] / np.maximum(now[low] - fit[low], 1e-300)).min()
            x[free] = now + step * (fit - now)
            gone = [k for k, value in zip(free, x[free], strict=True) if value <= 1e-12]
            x[gone] = 0
            free = [k for k in free if k not in gone]
            if not free:
                break
        if free:
            x[free] = fit
    return x


def plan_patterns(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of size classes with their repeat counts, which use every piece exactly once.

    ``histogram[c]`` is the number of pieces of class ``c``; the last class fills a window.
    """
    classes = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    shapes = combinations(classes)
    matrix = np.zeros((classes, len(shapes)))
    for column, shape in enumerate(shapes):
        for size in shape:
            matrix[size - 1, column] += 1
    wanted = nonnegative_least_squares(matrix, histogram[1:].astype(float))
    plan = []

    def use(shape: tuple[int, ...], most: int | None = None) -> None:
        needed = {size: shape.count(size) for size in shape}
        repeats = min(int(left[size]) // count for size, count in needed.items())
        repeats = repeats if most is None else min(repeats, most)
        if repeats > 0:
            plan.append((shape, repeats))
            for size, count in needed.items():
                left[size] -= repeats * count

    for column in np.argsort(-wanted, kind="stable"):
        if wanted[column] < 1:
            break
        use(shapes[column], int(wanted[column]))
    while left.any():
        shape, room, spare = [], classes, left.copy()
        while room and (fits := np.flatnonzero(spare[:room + 1])).size:
            size = int(fits[-1])
            count = min(room // size, int(spare[size]))
            shape += [size] * count
            spare[size] -= count
            room -= size * count
        use(tuple(shape))
    return plan


def pack_pieces(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces that ``cut_documents`` makes.

    Every piece is in one sequence, a sequence holds at most ``window`` tokens, and its pieces
    stand one after another from offset 0.  An empty table stays empty.
    """
    pieces = stored(pieces, "pieces")
    per_task = pieces.groupBy("size_class", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("size_class").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = stored(per_task.select("size_class", "task", "n", F.coalesce(
        F.sum("n").over(earlier), F.lit(0)).alias("before")), "piece_ranks")
    histogram = np.zeros(-(-window // GRAIN) + 1, np.int64)
    for size_class, count in starts.groupBy("size_class").agg(F.sum("n")).collect():
        histogram[size_class] = count
    plan = plan_patterns(histogram)

    # For each class, which ranks go to which combination: (first rank, copies in the
    # combination, first sequence, place of the class in the combination).
    lanes: list[list[tuple[int, int, int, int]]] = [[] for _ in histogram]
    used = [0] * len(histogram)
    bases = [0, *accumulate(repeats for _, repeats in plan)]
    for (shape, repeats), base in zip(plan, bases, strict=False):
        for size in dict.fromkeys(shape):
            count = shape.count(size)
            lanes[size].append((used[size], count, base, shape.index(size)))
            used[size] += repeats * count
    tables = [np.array(lane, np.int64).reshape(-1, 4) for lane in lanes]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size_class").to_numpy()
            rank = batch.column("rank").to_numpy()
            found = np.zeros((len(size), 4), np.int64)
            for one in np.unique(size):
                own = size == one
                lane = np.searchsorted(tables[one][:, 0], rank[own], side="right") - 1
                found[own] = tables[one][lane]
            first, count, base, place_in = found.T
            yield pa.RecordBatch.from_arrays(
                [*(c for c, name in zip(batch.columns, batch.schema.names, strict=True)
                   if name != "rank"),
                 pa.array(base + (rank - first) // np.maximum(count, 1)),
                 pa.array(place_in + (rank - first) % np.maximum(count, 1))],
                names=[*(n for n in batch.schema.names if n != "rank"), "sequence_id", "place"])

    ranked = pieces.join(starts.drop("n"), ["size_class", "task"]).withColumn(
        "rank", F.col("before") + F.col("task_rank")).drop("task", "task_rank", "before")
    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("place", "long")
    in_sequence = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1)
    return (ranked.mapInArrow(place, schema)
            .withColumn("offset", F.coalesce(F.sum("length").over(in_sequence), F.lit(0)))
            .drop("place", "size_class"))


def packed_documents(spark: SparkSession, root: str, rank_file: str | None = None,
                     window: int = 2048) -> DataFrame:
    """Where each piece of each document lies once all documents are packed into windows.

    ``rank_file`` defaults to the 50k byte-level vocabulary in the folder ``TOKENIZER_DIR`` names.
    """
    docs = read_table(spark, root, "documents")
    return pack_pieces(cut_documents(docs, rank_file or default_rank_file(), window), window)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
