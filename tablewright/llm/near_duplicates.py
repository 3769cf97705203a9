"""Near-duplicate documents by multi-index search over short MinHash signatures.

A document's signature is a row of small numbers, each one the low bits of a minimum over its
shingles.  Two signatures that differ in few places must, by the pigeonhole principle, agree in all
places but one of some chunk.  Each chunk is therefore indexed once for every place that may be
wrong, and documents that share an index entry are candidates.  Candidates are confirmed on their
full shingle sets, so no two texts are linked by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.tables import few_rows, stored
from tablewright.sources.tables import read_table

#: The indexed part of a signature has CHUNKS chunks of PLACES numbers of 8 bits.  Signatures that
#: differ in fewer than 2 * CHUNKS of these 40 places always become candidates.
CHUNKS, PLACES = 8, 5
#: Further numbers, eight to a 64-bit integer, only tell how similar two candidates are.
EXTRA = 27
#: Groups of up to this many rows are compared row by row before any text is read.
SMALL = 16
#: Shingles that a task holds at once when it compares groups.
TILE = 2_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words in ``text``, A-Z in lower case.

    Words are split at ASCII white space.  A text with fewer words is one shingle; one without
    words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = (runs ^ one[k:len(words) - size + 1 + k]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """A set's signature as 64-bit integers, the chunks first, 8 bits for each place."""
    count = CHUNKS * PLACES + EXTRA * 8
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(count, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        least = np.minimum(least, (part * factors[:, None]).min(axis=1))
    places = ((least * _MIX) >> np.uint64(56)).astype(np.uint8)
    chunks = np.zeros((CHUNKS, 8), np.uint8)
    chunks[:, :PLACES] = places[:CHUNKS * PLACES].reshape(CHUNKS, PLACES)
    return np.concatenate([chunks.ravel(), places[CHUNKS * PLACES:]]).view("<i8")


def furthest(percent: int, extra: int = EXTRA) -> int:
    """Bits in which signatures of sets at the threshold differ at most, with ``extra`` integers.

    Numbers that differ do so in half their bits.  The bound lies 4.5 standard deviations above the
    average: one such pair in 100,000 differs in more.
    """
    places, other = CHUNKS * PLACES + extra * 8, 1 - percent / 100
    spread = places * (2 * other + 16 * other * (1 - other))
    return math.ceil(4 * places * other + 4.5 * math.sqrt(spread))


def sign_documents(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, size and 128-bit hash of the shingle set, and the signature of each text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            counts, hashes, chunks = [], [], []
            for text in batch.column(1):
                shingles = shingle_hashes(text.as_py(), size)
                counts.append(len(shingles))
                hashes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                chunks.append(signature(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(hashes, pa.binary()),
                 pa.array(chunks, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_hash", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash binary, signature array<long>")


def index_entries() -> Column:
    """Keys under which a signature is found: each chunk with each of its places left out."""
    return F.array(*(
        F.xxhash64(F.lit(PLACES * chunk + place), F.element_at("signature", chunk + 1)
                   .bitwiseAND(F.lit(~(0xFF << (8 * place)))))
        for chunk in range(CHUNKS) for place in range(PLACES)))


def find_links(members: DataFrame, visitors: DataFrame, texts: DataFrame, size: int,
               percent: int) -> DataFrame:
    """Links (a, b) between the visitors and the members of each arena.

    ``members`` and ``visitors`` have ``arena`` and ``id``.  The members of an arena are linked
    with each other already, so a visitor's first link is enough: it tries the members by the
    distance of their signatures, nearest first, and only one that links with none tries all that
    are near enough.  Large arenas are cut into tiles of ``TILE`` shingles from each side.
    """
    def sides(rows: DataFrame, own: str, other: str, sizes: DataFrame) -> DataFrame:
        cut = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        return rows.join(sizes, "arena").select(
            "arena", "id", cut.alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    def tiles(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(texts.select("id", "n"), "id").groupBy("arena").agg(
            F.ceil(F.sum("n") / TILE).cast("int").alias(name))

    far = furthest(percent)
    sizes = stored(tiles(members, "chunk").join(tiles(visitors, "slice"), "arena"), "tiles")
    columns = ["arena", "chunk", "slice", "visits", "id"]
    rows = (sides(members, "chunk", "slice", sizes).withColumn("visits", F.lit(False))
            .select(columns).union(sides(visitors, "slice", "chunk", sizes)
                                   .withColumn("visits", F.lit(True)).select(columns)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, sets, signs, table = None, [], [], [], None
        for batch in few_rows(batches):
            found = []
            data = batch.to_pydict()
            for *now, visits, one, text, sign in zip(*data.values(), strict=True):
                if now != tile:
                    tile, ids, sets, signs, table = now, [], [], [], None
                own = shingle_hashes(text, size)
                bits = np.array(sign, np.int64).view(np.uint64)
                if not visits:
                    ids.append(one)
                    sets.append(own)
                    signs.append(bits)
                    continue
                if not ids:  # none of the arena's members fell into this tile
                    continue
                if table is None:
                    table = np.array(signs), np.array([len(x) for x in sets])
                apart = np.bitwise_count(table[0] ^ bits).sum(axis=1)
                fits = ((apart <= far) & (100 * np.minimum(table[1], len(own))
                                          >= percent * np.maximum(table[1], len(own))))
                near = np.flatnonzero(fits)
                for k in near[apart[near].argsort(kind="stable")]:
                    shared = count_shared(sets[k], own)
                    if 100 * shared >= percent * (len(sets[k]) + len(own) - shared):
                        found.append((ids[k], one))
                        break
            yield pa.RecordBatch.from_arrays(
                [pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)],
                names=["a", "b"])

    return (rows.join(texts, "id").repartition("arena", "chunk", "slice")
            .sortWithinPartitions("arena", "chunk", "slice", "visits")
            .select(*columns, "text", "signature").mapInArrow(compare, "a long, b long"))


def count_shared(one: np.ndarray, other: np.ndarray) -> int:
    """Members that two sorted sets have in common."""
    if len(one) > len(other):
        one, other = other, one
    at = np.searchsorted(other, one)
    at[at == len(other)] = 0
    return int((other[at] == one).sum())


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each row of ``docs`` (``doc_id``, ``text``) is in.

    Two texts are linked if their sets of ``size``-word shingles share ``percent`` of their union
    or more.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links) and ``kept`` (whether that is the row's own).  Texts without words, or null, are linked
    with nothing; other columns are ignored; an empty table stays empty.

    Texts with equal sets are one class from the start, however many there are.  First every class
    is compared with the smallest one under each of its index entries.  Where classes under an entry
    are then still in different groups, those of the smaller group are held against the larger one
    as a whole.  So no link between groups is lost, and no table lists the pairs within a group.
    """
    signed = stored(sign_documents(docs, size), "signed")
    classes = stored(signed.filter("n_shingles > 0").groupBy("set_hash").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
        F.first("signature").alias("signature")), "classes")
    # Two different sets share t of their union only if each has t / (1 - t) members.
    entries = classes.filter(F.col("n") * (100 - percent) >= percent).select(
        "id", F.explode(index_entries()).alias("entry"))
    crowded = stored(entries.groupBy("entry").agg(F.min("id").alias("low"), F.max("id").alias("top"))
                     .filter("low < top").select("entry", "low"), "crowded")
    shared = stored(entries.join(crowded, "entry"), "shared")
    found = stored(shared.select("id").distinct(), "found")
    signs = classes.select("id", "n", "signature")
    texts = stored(docs.select(F.col("doc_id").alias("id"), "text").join(found, "id", "left_semi")
                   .join(signs, "id"), "texts")
    signs = texts.select("id", "n", "signature")

    stars = (shared.filter("low < id").select(F.col("low").alias("arena"), "id").distinct()
             .join(signs, "id").join(signs.toDF("arena", "n_low", "signature_low"), "arena")
             .filter(alike("n", "signature", "n_low", "signature_low", percent)))
    stars = stored(stars.select("arena", "id"), "stars")
    centres = stars.select("arena", F.col("arena").alias("id")).distinct()
    links = stored(find_links(centres, stars, texts, size, percent), "star_links")
    groups = stored(connected_components(links), "groups")

    placed = shared.join(groups, "id", "left").select(
        "entry", "id", F.coalesce("component", "id").alias("group"))
    split = stored(placed.groupBy("entry").agg(F.min("group").alias("low"), F.max("group").alias(
        "top")).filter("low < top").select("entry"), "split")
    open_rows = stored(placed.join(split, "entry"), "open")
    members = stored(open_rows.select(F.col("group").alias("arena"), "id").distinct(), "members")
    # Of two groups under an entry, the rows of the smaller one visit the larger one.
    ranks = stored(members.groupBy("arena").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("arena").alias("group"), F.struct("rows", "arena").alias("rank")), "ranks")
    guests = open_rows.join(ranks, "group").join(signs, "id")
    small = F.col("rank.rows") <= SMALL
    hosts = guests.filter(small).select("entry", "rank", "n", "signature").union(
        open_rows.join(ranks.filter(~small), "group").select(
            "entry", "rank", F.lit(None), F.lit(None)).distinct()).toDF(
        "host_entry", "host_rank", "host_n", "host_signature")
    visitors = stored(guests.join(hosts, (F.col("entry") == F.col("host_entry")) & (
        F.col("rank") < F.col("host_rank")) & (F.col("host_n").isNull() | alike(
            "n", "signature", "host_n", "host_signature", percent)))
        .select(F.col("host_rank.arena").alias("arena"), "id").distinct(), "visitors")
    links = links.union(find_links(members, visitors, texts, size, percent))
    groups = stored(connected_components(links), "groups")

    named = stored(classes.join(groups, "id", "left").select(
        "set_hash", F.coalesce("component", "id").alias("component")), "named")
    component = F.coalesce("component", "doc_id")
    return signed.join(named, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"))


def alike(n: str, signature: str, other_n: str, other_signature: str, percent: int) -> Column:
    """Whether two sets can share ``percent`` of their union, by their sizes and signatures.

    Part of the signatures settles most pairs; only the others are compared in full.
    """
    part = EXTRA // 3
    return ((100 * F.least(n, other_n) >= percent * F.greatest(n, other_n))
            & (bits_apart(signature, other_signature, part) <= furthest(percent, part))
            & (bits_apart(signature, other_signature, EXTRA) <= furthest(percent)))


def bits_apart(a: str, b: str, extra: int) -> Column:
    """In how many bits two signatures differ, counting ``extra`` integers after the chunks."""
    def differ(part: int) -> Column:
        return F.bit_count(F.element_at(a, part).bitwiseXOR(F.element_at(b, part)))

    return sum((differ(part) for part in range(2, CHUNKS + extra + 1)), differ(1))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), size=2)
