"""All stages on a small table with odd rows; texts and the password are made up for the test."""

import random
from collections import defaultdict

import corpus_pipeline
from tablewright.llm import packing


def test_from_documents_to_packed_tokens(spark, scratch):
    draw = random.Random(8)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(200)]
             for lang, letters in (("en", "thewnda"), ("de", "schünge"), ("fr", "éleauxp"), ("es", "ñociólr"))}
    texts = {k: " ".join(draw.choices(words[lang], k=draw.choice([30, 80, 3000])))
             for k in range(40) for lang in [list(words)[k % 4]]}
    texts |= {40: texts[0], 41: texts[0], 42: None, 43: "", 44: "?!",
              45: texts[1] + ' password = "correcthorsebattery9"'}
    rows = [(k, text, list(words)[k % 4] if k < 42 else None, "src0" if k % 3 else None, None)
            for k, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()

    kept = {row.doc_id for row in packed}
    assert len(kept & {0, 40, 41}) <= 1 and not kept & {42, 43, 44}
    with open(packing.default_rank_file(), "rb") as file:
        encoding = packing.load_encoding(file.read())
    sequences = defaultdict(list)
    for row in packed:
        assert len(row.ids) == row.length
        sequences[row.sequence_id].append((row.offset, row.length))
        if row.length == row.doc_tokens:
            text = encoding.decode(row.ids[:-1])
            assert "correcthorse" not in text and row.ids[-1] == 1
            assert row.doc_id == 45 or text == texts[row.doc_id]
    for pieces in sequences.values():
        pieces.sort()
        assert [start for start, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048
