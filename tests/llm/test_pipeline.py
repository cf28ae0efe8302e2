"""The stages from documents to packed sequences, on documents made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from reelrank.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_odd_and_empty_tables(spark):
    draw = random.Random(2)

    def prose(n: int) -> str:
        return " ".join("".join(draw.choice("abcdefgé") for _ in range(5)) for _ in range(n))

    passage = prose(90)
    texts = [None, "", prose(4000), *(f"{prose(60)} {passage} {prose(60)}" for _ in range(3)),
             *[prose(40)] * 2, "Mr Adam Sample wrote to a.b@mail.example.com " + prose(30)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)],
                                 SCHEMA)
    for given in (docs, docs.limit(0)):
        folder = work_dir(spark, "tables")
        given.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
            f"{folder}/labels.parquet")
        kept = given
        for name, stage in corpus_pipeline.STAGES[:-1]:
            path = work_dir(spark, "stage")
            stage(spark, kept, folder).write.parquet(path)
            kept = spark.read.parquet(path)
            assert kept.columns == docs.columns, name
        found = {r.doc_id: r for r in kept.collect()}
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
        assert {r.doc_id for r in packed.collect()} == set(found)
        if given is docs:
            assert found[2].text == texts[2] and 7 not in found and 6 in found
            assert all(passage not in found[i].text for i in (3, 4, 5))
            assert "Sample" not in found[8].text and found[8].n_chars == len(found[8].text)
        else:
            assert not found


def test_repeated_passages_of_over_50_words_go(spark):
    draw = random.Random(5)

    def prose(n: int) -> str:
        return " ".join("".join(draw.choice("abcdefgh") for _ in range(4)) for _ in range(n))

    passage, short = prose(55), prose(45)
    assert 200 < len(short) < len(passage) < 400
    texts = [f"{prose(60)} {p} {prose(60)}" for p in (passage, passage, short, short)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(
        spark, docs, "").collect()}
    assert all(passage not in found[i] and found[i].split()[:59] == texts[i].split()[:59]
               for i in (0, 1))
    assert [found[2], found[3]] == texts[2:]
