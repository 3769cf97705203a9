"""Ranked search against a plain scoring of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from tablewright.llm import ranked_search


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def plain_ranking(docs, queries, keep=10):
    counts = [(doc, terms(text)) for doc, text in docs]
    filled = [held for _, held in counts if held]
    n, length = len(filled), sum(held.total() for held in filled)
    found = {}
    for item, text in queries.items():
        scores = []
        for doc, held in counts:
            score = 0
            for term, repeats in terms(text).items():
                if held[term]:
                    df = sum(term in other for other in filled)
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                    burden = 25 + 75 * held.total() * n // length
                    score += repeats * weight * (10**9 * held[term] // (1000 * held[term] + 8 * burden))
            if score and doc is not None:
                scores.append((-score, doc))
        found |= {(item, rank): (doc, -score)
                  for rank, (score, doc) in enumerate(sorted(scores)[:keep], 1)}
    return found


def ranked(rows):
    return {(row.item_id, row["rank"]): (row.doc_id, row.score) for row in rows.collect()}


@pytest.mark.parametrize("leaf,cells", [(16, 1 << 22), (2, 2000)])
def test_equals_plain_ranking(spark, monkeypatch, leaf, cells):
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé1", k=draw.randint(1, 3))) for _ in range(120)]
    docs = [(k, " ".join(draw.choices(words, k=draw.choice([1, 5, 30, 200])))) for k in range(300)]
    docs += [(k + 300, docs[7][1].upper().replace(" ", "-.\n")) for k in range(15)]
    docs += [(400, None), (401, ""), (402, "?!"), (403, "ab " * 30_000), (None, docs[7][1])]
    queries = {k: " ".join(draw.choices(words, k=draw.randint(1, 40))) for k in range(60)}
    queries |= {60: docs[7][1], 61: None, 62: "unheardof", 63: "", None: words[3]}
    table = spark.createDataFrame([(*row, "x", 1) for row in docs],
                                  "doc_id long, text string, item_id string, score int")
    asked = spark.createDataFrame([*queries.items(), (60, docs[7][1])], "item_id long, text string")
    assert ranked(ranked_search.rank_documents(table.repartition(4), asked)) == plain_ranking(
        docs, queries)


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TERMS", 3)
    docs = [(k, text) for k, text in enumerate(["a b c", "b c d", "d e", "f", "a a a a"])]
    queries = {1: "a b", 2: "c d e f", 3: "f", 4: "b"}
    found = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(list(queries.items()), "item_id long, text string"), keep=2)
    assert ranked(found) == plain_ranking(docs, queries, keep=2)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a")], none.schema)
    assert ranked_search.rank_documents(none, some).count() == 0
    assert ranked_search.rank_documents(some, none).count() == 0
