"""Repeated strings where one lead is very common, in periodic text and in cut characters."""

from __future__ import annotations

import random

import pytest

from reelrank.llm import repeats

SCHEMA = "doc_id long, text string"


def without_repeats(texts: list[str], length: int) -> list[bytes]:
    whole, seen = [t.encode() for t in texts], {}
    for t in whole:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    out = []
    for t in whole:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"x" * length
        out.append(bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("runs", [5, 4_000])
def test_one_passage_in_many_surroundings(spark, monkeypatch, runs):
    monkeypatch.setattr(repeats, "RUNS_PER_PART", runs)
    draw = random.Random(7)

    def letters(n: int) -> str:
        return "".join(draw.choice("abcdefghé ") for _ in range(n))

    core, edges = letters(150), [letters(40) for _ in range(3)]
    texts = [letters(draw.randrange(90)) + draw.choice(edges)[draw.randrange(40):] + core
             + draw.choice(edges)[:draw.randrange(40)] + letters(60) for _ in range(60)]
    texts += ["é" * 500, "ab" * 400, "", core + "�" + core + letters(300) + "�"]
    rows = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), SCHEMA), 200)
    found = {r.rest.doc_id: r for r in rows.collect()}
    for i, kept in enumerate(without_repeats(texts, 200)):
        assert bytes(found[i].kept) == kept
        assert found[i].text.count("�") == kept.count("�".encode())
    assert any(r.spans for r in found.values())
