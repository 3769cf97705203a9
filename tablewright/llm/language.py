"""Language of documents by weighing several kinds of evidence.

A text's own characters say how likely each language is to write it.  The language that its markup
declares, the suffix of its address and its host say what to expect before reading.  How far a
declaration can be trusted, and what each suffix and host writes, is counted over the whole corpus;
a host with few documents leans on its suffix, and a suffix on the corpus.  Bayes' rule joins all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import few_rows, some_rows, stored, text_key
from tablewright.sources.tables import read_table

LANGUAGES = ("de", "en", "es", "fr")
#: Rows of each language, at most, from which the character model is fitted.
SAMPLE = 1000
#: Buckets for runs of three bytes.
BUCKETS = 1 << 16
#: Neighbouring runs share bytes, so each counts for a part of independent evidence only.
WEIGHT = 0.3
#: Documents that a host or suffix must have to count as much as the level above it.
SMOOTHING = 20.0


def byte_runs(text: str | None) -> np.ndarray:
    """Buckets of the runs of three bytes in the letters of a text, A-Z in lower case."""
    data = np.frombuffer(b" " + (text or "").encode().lower() + b" ", np.uint8).astype(np.uint32)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    data = np.where(letter, data, 32)
    data = data[np.concatenate([[True], (data[1:] != 32) | (data[:-1] != 32)])]
    if len(data) < 3:
        return np.empty(0, np.uint32)
    return ((data[:-2] * 65599 + data[1:-1]) * 65599 + data[2:]) * np.uint32(2654435769) >> 16


def fit_characters(docs: DataFrame, languages: tuple[str, ...], sample: int) -> np.ndarray:
    """Log-likelihood of each run (rows) in each language (columns).

    Fitted on up to ``sample`` rows that declare each language, drawn by a hash of their id.
    """
    counts = np.full((BUCKETS, len(languages)), 0.05)
    declared = dict(docs.filter(F.col("declared").isin(*languages)).groupBy("declared").count().collect())
    for column, language in enumerate(languages):
        own = docs.filter((F.col("declared") == language) & F.col("text").isNotNull())
        drawn = some_rows(own, "doc_id", sample, declared.get(language, 0)).select("text")
        parts = drawn.mapInArrow(_count_runs, "runs array<long>")
        for part in parts.toLocalIterator():
            counts[:, column] += part.runs
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            # Long texts would drown the others, so each adds its distinct runs once.
            total[np.unique(byte_runs(text.as_py()))] += 1
    yield pa.RecordBatch.from_arrays([pa.array([total])], names=["runs"])


def identify_languages(docs: DataFrame, languages: tuple[str, ...] = LANGUAGES,
                       sample: int = SAMPLE, least: float = 0.6) -> DataFrame:
    """The language of each row of ``docs``: ``doc_id``, ``text``, ``declared`` and ``address``.

    ``declared`` is the language its markup names, ``address`` its host.  Either may be null or
    unknown, and then says what rows like it say.  Returns ``doc_id``, ``language``, ``confidence``
    and ``kept``.  A text without letters, or null, has no language and isn't kept; nor is one whose
    best language has a confidence under ``least``.  Repeated rows are judged alike; other columns
    are ignored; an empty table stays empty.
    """
    table = docs.sparkSession.sparkContext.broadcast(fit_characters(docs, languages, sample))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            scores = []
            for text in batch.column(3):
                runs = byte_runs(text.as_py())
                scores.append(sum((table.value[runs[at:at + 65536]].sum(axis=0, dtype=np.float64)
                                   for at in range(0, len(runs), 65536)), np.zeros(len(languages)))
                              * WEIGHT if len(runs) else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(scores, pa.list_(pa.float64()))],
                names=["doc_id", "declared", "address", "written"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", text_key("declared").alias("declared"),
                        text_key("address").alias("address"), "text")
    suffix = F.regexp_extract("address", r"\.([^.]*)$", 1)
    read_rows = stored(keyed.mapInArrow(read, f"doc_id {kind}, declared string, address string, "
                                              "written array<double>")
                       .withColumn("suffix", suffix)
                       .withColumn("alone", shares(F.col("written"))), "written")

    def held(rows: DataFrame, *keys: str) -> DataFrame:
        """Documents in each language, by the texts alone."""
        return rows.groupBy(*keys).agg(F.array(*(
            F.coalesce(F.sum(F.get("alone", F.lit(k))), F.lit(0.0))
            for k in range(len(languages)))).alias("held"))

    def lean(own: str, above: str) -> Column:
        """Shares of a level, smoothed by those of the level above."""
        total = F.aggregate(own, F.lit(SMOOTHING), lambda a, b: a + b)
        return F.transform(F.arrays_zip(F.col(own).alias("own"), F.col(above).alias("above")),
                           lambda one: (one.own + SMOOTHING * one.above) / total)

    everywhere = held(read_rows).first()
    whole = np.array(everywhere.held if everywhere else [0.0] * len(languages)) + 1
    corpus = F.array(*(F.lit(float(share)) for share in whole / whole.sum()))
    suffixes = held(read_rows, "suffix").withColumn("corpus", corpus).select(
        "suffix", lean("held", "corpus").alias("above"))
    hosts = held(read_rows, "address", "suffix").join(suffixes, "suffix").select(
        "address", lean("held", "above").alias("expected"))
    # How often each language declares this value: its share of the documents in that language.
    trust = held(read_rows, "declared").select("declared", F.transform(
        F.arrays_zip(F.col("held").alias("own"), F.array(*map(F.lit, whole.tolist())).alias("all")),
        lambda one: (one.own + 0.5) / (one.all + 1)).alias("trust"))

    evidence = F.transform(
        F.arrays_zip("written", "expected", "trust"),
        lambda one: one.written + F.log(one.expected) + F.log(one.trust))
    judged = (read_rows.join(stored(hosts, "hosts"), "address")
              .join(stored(trust, "trust"), "declared")
              .select("doc_id", shares(evidence).alias("odds")))
    best = F.array_max("odds")
    named = F.get(F.array(*map(F.lit, languages)), F.array_position("odds", best).cast("int") - 1)
    return judged.select("doc_id", named.alias("language"), F.coalesce(best, F.lit(0.0))
                         .alias("confidence"), F.coalesce(best >= least, F.lit(False)).alias("kept"))


def shares(logs: Column) -> Column:
    """Probabilities from log-likelihoods, null for null."""
    def scaled(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        return F.transform(values, lambda one: one / total)

    powers = F.transform(logs, lambda one: F.exp(one - F.array_max(logs)))
    return F.get(F.transform(F.array(powers), scaled), F.lit(0))


def with_evidence(docs: DataFrame) -> DataFrame:
    """``documents`` with its columns under the names used here: each source is a host."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"),
                       F.col("source").alias("address"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document and whether it is certain enough to keep it."""
    return identify_languages(with_evidence(read_table(spark, root, "documents")))
