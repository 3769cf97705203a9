"""Passages that several documents share, found through compact windows.

Under one hash function every stretch of a text has a smallest shingle.  The shingles of a text form
a Cartesian tree by hash: a node covers all stretches in which it is the smallest.  Stretches of one
length under the same nodes of two trees make up a compact window, which stands for all of them at
once, so a text needs only few windows.  Texts with a passage in common have windows with the same
two smallest shingles.  Windows are joined on both, under several pairs of hash functions, and the
passages within them are confirmed on the texts.

A window is compared with the first text that has its two shingles, which may have less of the
passage than later ones.  That is rare under all pairs at once.  Where such windows stay without a
passage, all their runs of words are looked up as they are, so no copy is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.tables import few_rows, some_rows, stored
from tablewright.sources.tables import read_table

#: Words in a shingle.
SHINGLE = 5
#: Pairs of hash functions under which windows are joined.
PAIRS = ((0, 1), (2, 3), (4, 5))
#: Documents that are looked at for crowded windows, and how many of them crowd one.
SAMPLE, CROWD = 5000, 10
#: Parts into which the documents of a crowded window are dealt.
SLICES = 1000
#: Documents that are compared with one source in the same task.
PARTNERS = 500
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_row(text: str | None) -> np.ndarray:
    """Hashes of the shingles of a text in order, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    count = len(words) - SHINGLE + 1
    if count < 1:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(count, np.uint64)
    for k in range(SHINGLE):
        runs = (runs ^ one[k:count + k]) * _MIX
        runs ^= runs >> np.uint64(29)
    return runs


def compact_windows(shingles: np.ndarray, least: int) -> list[tuple[np.ndarray, ...]]:
    """Windows under each of ``PAIRS``: keys, first starts and last starts of their stretches.

    All stretches of ``least`` shingles that start within a window have the same two smallest
    shingles, from which its key is made.  As they have one length, the trees needn't be built: the
    minimum of a moving stretch names the node that covers it.
    """
    starts = len(shingles) - least + 1
    if starts < 1:
        return []
    low, length = shingles * window_factors()[:, None], 1
    low ^= low >> np.uint64(31)
    while length < least:
        step = min(length, least - length)
        low = np.minimum(low[:, :-step], low[:, step:])
        length += step
    found = []
    for one, two in PAIRS:
        keys = (low[one] ^ (low[two] >> np.uint64(29))) * _MIX ^ low[two]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        found.append((keys[first], first, np.append(first[1:], starts) - 1))
    return found


def align(source: list[int], first: dict[int, int], other: list[int]) -> np.ndarray:
    """Where each shingle of ``other`` stands in ``source``, or -1.

    Of several places, the one that goes on from the last match wins, else the first.
    """
    places, shift = [], len(source)
    for at, shingle in enumerate(other):
        place = at + shift
        if not (0 <= place < len(source) and source[place] == shingle):
            place = first.get(shingle, -1)
            if place >= 0:
                shift = place - at
        places.append(place)
    return np.array(places, np.int64)


def common_passages(source: np.ndarray, first: dict[int, int], other: np.ndarray, least: int,
                    percent: int) -> list[tuple[int, int, int, float]]:
    """Stretches of ``other`` that ``source`` has too: start, end, start in source, similarity.

    Both are rows of shingle hashes; ``first`` is where each one of the source is first.  A stretch
    runs on over changed words as long as both texts go on in step.  It counts if its shingles and
    those of its counterpart share ``percent`` of their union; if not, its unchanged parts may.
    """
    place = align(source.tolist(), first, other.tolist())
    at = np.flatnonzero(place >= 0)
    found = []

    def split(at: np.ndarray, gap: int, drift: int) -> list[np.ndarray]:
        apart = (np.diff(at) > gap) | (np.abs(np.diff(place[at] - at)) > drift)
        return np.split(at, np.flatnonzero(apart) + 1)

    def add(part: np.ndarray) -> bool:
        start, end = int(part[0]), int(part[-1]) + 1
        mine = np.unique(other[start:end])
        theirs = np.unique(source[place[part].min():place[part].max() + 1])
        both = len(np.intersect1d(mine, theirs, assume_unique=True))
        similar = both / (len(mine) + len(theirs) - both)
        if 100 * similar >= percent:
            found.append((start, end, int(place[part].min()), similar))
        return 100 * similar >= percent

    for part in split(at, 2 * SHINGLE, SHINGLE):
        if len(part) and 100 * (part[-1] + 1 - part[0]) >= percent * least and not add(part):
            for piece in split(part, 1, 0):
                if len(piece) >= least:
                    add(piece)
    return found


def window_factors() -> np.ndarray:
    """What shingles are multiplied with under each hash function."""
    random = np.random.default_rng(11).integers(0, 1 << 63, 2 * len(PAIRS), np.uint64)
    return random * np.uint64(2) + np.uint64(1)


def list_windows(docs: DataFrame, least: int) -> DataFrame:
    """Compact windows of all texts: ``key``, ``id``, ``turn`` (the pair) and the starts it spans."""

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows, turns, parts = [], [], []
            for row, text in enumerate(batch.column(1)):
                for turn, part in enumerate(compact_windows(shingle_row(text.as_py()), least)):
                    rows.append(np.full(len(part[0]), row, np.int64))
                    turns.append(np.full(len(part[0]), turn, np.int32))
                    parts.append(part)
            if parts:
                keys, first, last = map(np.concatenate, zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(np.concatenate(rows))),
                     pa.array(np.concatenate(turns)), pa.array(first.astype(np.int32)),
                     pa.array(last.astype(np.int32))], names=["key", "id", "turn", "first", "last"])

    return docs.select("doc_id", "text").mapInArrow(
        cover, "key long, id long, turn int, first int, last int")


def shared_windows(docs: DataFrame, least: int) -> DataFrame:
    """The windows whose key several texts have, with the smallest id among them as ``source``.

    Most windows belong to one text alone; they are shuffled once and dropped.  The texts of a key
    that many have, as a sample shows, are dealt to several tasks.
    """
    sample = some_rows(docs.select("doc_id", "text"), "doc_id", SAMPLE, docs.count())
    crowded = stored(list_windows(sample, least).groupBy("key").agg(
        F.count_distinct("id").alias("texts")).filter(F.col("texts") >= CROWD)
        .select("key", F.lit(True).alias("crowded")), "crowded")
    # A text has few windows, so the sample has room for a bounded number of crowded ones.
    dealt = list_windows(docs, least).join(F.broadcast(crowded), "key", "left").withColumn(
        "slice", F.when(F.col("crowded"), F.pmod(F.xxhash64("id"), F.lit(SLICES))))
    together = Window.partitionBy("key", "slice")
    shared = stored(dealt.withColumn("low", F.min("id").over(together))
                    .withColumn("high", F.max("id").over(together))
                    .filter("crowded or low < high")
                    .select("key", "id", "turn", "first", "last"), "shared")
    sources = stored(shared.groupBy("key").agg(F.min("id").alias("source"), F.max("id").alias("high"))
                     .filter("source < high").drop("high"), "sources")
    return stored(shared.join(sources, "key"), "windows")


def count_spans(spans: pa.StructArray, starts: int) -> np.ndarray:
    """In how many of ``spans``, with their ``first`` and ``last`` place, each place lies."""
    first, last = (spans.field(name).to_numpy() for name in ("first", "last"))
    change = np.bincount(np.minimum(first, starts), minlength=starts + 1)
    change -= np.bincount(np.minimum(last + 1, starts), minlength=starts + 1)
    return change[:starts].cumsum()


def hash_runs(shingles: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    """Hashes of the runs of ``words`` words that start at the words ``at``."""
    runs = np.full(len(at), words, np.uint64)
    for k in (*range(0, words - SHINGLE, SHINGLE), words - SHINGLE):
        runs = (runs ^ shingles[at + k]) * _MIX
        runs ^= runs >> np.uint64(29)
    return runs


def missed_copies(texts: DataFrame, windows: DataFrame, found: DataFrame, words: int) -> DataFrame:
    """Copied runs of ``words`` words that ``found`` lacks, in its columns, with the first text.

    Every run of ``words`` words lies in one window of the first pair, and its copies in windows with
    the same key.  So only runs in windows whose key has one without a passage are listed, one row
    for each, and the first text with a run is its source.  Copies share their windows under the
    other pairs too, which leaves out most runs around a short common line.
    """
    covered = found.groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("start_word", "end_word")).alias("covered"))
    settled = F.exists("covered", lambda one: (one.start_word <= F.col("first"))
                       & (F.col("last") + words <= one.end_word))
    shared = stored(windows.filter("turn = 0").join(covered, "id", "left").select(
        "key", "id", "first", "last",
        ((F.col("source") < F.col("id")) & ~F.coalesce(settled, F.lit(False))).alias("open")),
        "settled")
    unsettled = stored(shared.filter("open").select("key").distinct(), "unsettled")
    spans = shared.join(unsettled, "key").select("id", "first", "last", F.lit(True).alias("open"))
    others = windows.filter("turn > 0").select("id", "first", "last", F.lit(False))
    wanted = stored(spans.union(others).groupBy("id").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"), F.max("open").alias("open"))
        .filter("open").drop("open").join(covered, "id", "left"), "wanted")

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            for one, text, spans, covered in zip(*batch.columns, strict=True):
                shingles = shingle_row(text.as_py())
                starts = max(len(shingles) - words + SHINGLE, 0)
                at = np.flatnonzero(count_spans(spans.values, starts) >= len(PAIRS))
                is_open = np.ones(len(at), bool)
                for part in covered.as_py() or []:
                    is_open &= (at < part["start_word"]) | (at + words > part["end_word"])
                runs = hash_runs(shingles, at, words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.view(np.int64)), pa.array(np.full(len(at), one.as_py(), np.int64)),
                     pa.array(at), pa.array(is_open)], names=["run", "id", "word", "open"])

    runs = stored(texts.toDF("id", "text").join(wanted, "id").select(
        "id", "text", "spans", "covered").mapInArrow(
            list_runs, "run long, id long, word long, open boolean"), "runs")
    first = stored(runs.groupBy("run").agg(F.min(F.struct("id", "word")).alias("first"),
                                           F.max("id").alias("last"))
                   .filter("first.id < last").select(
                       "run", F.col("first.id").alias("source_id"),
                       F.col("first.word").alias("source_word")), "first_runs")
    return runs.filter("open").join(first, "run").filter("source_id < id").select(
        F.col("id").alias("doc_id"), F.col("word").alias("start_word"),
        (F.col("word") + words).alias("end_word"), "source_id", "source_word",
        F.lit(1.0).alias("similarity"))


def join_overlapping(found: DataFrame) -> DataFrame:
    """One passage for all those that overlap and have the same source, as similar as the least."""
    order = Window.partitionBy("doc_id", "source_id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.col("start_word") >= F.coalesce(reached, F.lit(0))).cast("int")
    return (found.withColumn("apart", apart)
            .withColumn("stretch", F.sum("apart").over(order.rowsBetween(
                Window.unboundedPreceding, Window.currentRow)))
            .groupBy("doc_id", "source_id", "stretch").agg(
                F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"),
                F.min_by("source_word", "start_word").alias("source_word"),
                F.min("similarity").alias("similarity"))
            .select(found.columns))


def drop_contained(found: DataFrame) -> DataFrame:
    """Leave out passages that lie within another one of the same text; of equal ones the first
    source counts.  The other source has that part too, so no group of texts falls apart."""
    order = Window.partitionBy("doc_id").orderBy("start_word", F.desc("end_word"), "source_id")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("reached", reached)
            .filter("reached is null or end_word > reached").drop("reached"))


def shared_passages(docs: DataFrame, words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of ``words`` words or more that a row of ``docs`` shares with an earlier one.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row for each passage: ``doc_id``, its first
    word and the word after its last one (``start_word``, ``end_word``), ``source_id`` and
    ``source_word`` where it stands in the document with the smallest id found to have it, and
    ``similarity``, the share of five-word shingles they have in common, ``percent`` or more.
    Documents that share nothing have no row; null, empty and short texts never do, and an empty
    table gives an empty result.  Other columns are ignored.  Rows that repeat a ``doc_id`` count as
    one document.  A passage that many documents have is listed once for each of them, never for
    each pair, and none lies within another one of its document.
    """
    least = words - SHINGLE + 1
    texts = docs.select("doc_id", "text")
    windows = shared_windows(texts, least)
    pairs = windows.filter("source < id").groupBy("source", "id").agg(
        F.min("first").alias("left"), (F.max("last") + least).alias("right"))
    pairs = stored(pairs, "pairs")
    slices = stored(pairs.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / PARTNERS).cast("int")
                                                .alias("slices")), "slices")
    others = pairs.join(slices, "source").select(
        "source", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int").alias("slice"), "id",
        "left", "right")
    own = slices.select("source", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
                        .alias("slice"), F.col("source").alias("id"), F.lit(-1), F.lit(-1))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, first = np.empty(0, np.uint64), {}
        for batch in batches:
            found = []
            for source, one, left, text in zip(*map(
                    batch.column, ("source", "id", "left", "text")), strict=True):
                shingles, left = shingle_row(text.as_py()), left.as_py()
                if left < 0:
                    base, places = shingles, range(len(shingles) - 1, -1, -1)
                    first = dict(zip(shingles[::-1].tolist(), places, strict=True))
                    continue
                found += ((one.as_py(), left + start, left + end + SHINGLE - 1, source.as_py(), at,
                           similar) for start, end, at, similar in common_passages(
                               base, first, shingles, least, percent))
            columns = list(zip(*found, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column, pa.int64()) for column in columns[:5]),
                 pa.array(columns[5], pa.float64())],
                names=["doc_id", "start_word", "end_word", "source_id", "source_word", "similarity"])

    # Of a partner's text, only the words that its windows reach are sent.
    reached = F.array_join(F.slice(
        F.regexp_extract_all("text", F.lit(r"\S+"), F.lit(0)), F.col("left") + 1,
        F.col("right") - F.col("left") + SHINGLE - 1), " ")
    found = stored(
        others.union(own).join(texts.toDF("id", "text"), "id")
        .withColumn("text", F.when(F.col("left") >= 0, reached).otherwise(F.col("text")))
        .repartition("source", "slice")
        .sortWithinPartitions("source", "slice", "left")
        .mapInArrow(confirm, "doc_id long, start_word long, end_word long, source_id long, "
                             "source_word long, similarity double"), "passages")
    return drop_contained(join_overlapping(
        found.union(missed_copies(texts, windows, found, words))))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return shared_passages(read_table(spark, root, "documents"))
