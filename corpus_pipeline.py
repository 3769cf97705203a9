"""From raw documents to packed training sequences, stage by stage.

Run ``run(spark, folder)`` on a folder with a ``documents`` table, or take single stages from
``STAGES``.  Every stage is written to the shared work folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.language import identify_languages, with_evidence
from tablewright.llm.mixing import mix_documents
from tablewright.llm.near_duplicates import near_duplicates
from tablewright.llm.packing import cut_documents, default_rank_file, pack_pieces
from tablewright.llm.secrets import redact_secrets
from tablewright.llm.tables import stored
from tablewright.sources.tables import read_table


def without_rejected(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` less the rows that ``judged`` doesn't keep."""
    rejected = stored(judged.filter("not kept").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return without_rejected(docs, identify_languages(with_evidence(docs)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_rejected(docs, near_duplicates(docs))


def redact(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Choose documents by target weights; one that is used in several epochs has several rows."""
    return mix_documents(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_pieces(cut_documents(docs, default_rank_file(), keep_ids=True))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", redact),
    ("mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table below ``root``; returns the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
