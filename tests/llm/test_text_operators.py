"""Text operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from reelrank.llm import byte_bpe, cascade, neighbours, packing, repeats, simhash, surrogates
from reelrank.llm import line_quality, token_files, toxicity
from reelrank.llm.tokens import WORD_TOKENIZER, tokenizer_file

SCHEMA = "doc_id long, text string, row string, tokens int"


def texts() -> list[str | None]:
    draw = random.Random(3)
    prose = [" ".join(draw.choice("alpha beta gamma delta été straße naïve 'tis it's 42 ,".split())
                      for _ in range(n)) for n in (1, 5, 30, 200, 4000)]
    shared = " ".join(str(draw.random()) for _ in range(40))
    return [None, "", " \n\t", "Été  x", *prose, prose[2], prose[2],
            "start " + shared + " end", "other " + shared, "a" * 900]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, (None, "no id", None, None)], SCHEMA)


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file(None, WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    for bits in (1, 8):
        out = str(tmp_path / f"planes{bits}")
        token_files.write_token_files(docs, out, path, plane_bits=bits, chunk_ids=300,
                                      block_ids=128)
        found = {r.doc_id: r for r in token_files.read_token_files(spark, out).collect()}
        start = found[None].n_tokens
        for i, text in enumerate(texts()):
            ids = library.encode(text or "", add_special_tokens=False).ids + [2]
            assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
            assert found[i].start == start
            start += len(ids)


def test_packing_uses_every_token_once_within_capacity(docs):
    rows = packing.pack(docs, tokenizer_file(None, WORD_TOKENIZER), capacity=64).collect()
    used, covered = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        used[r.sequence_id] = r.offset + r.length
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.start)):
        assert r.start == covered.get(r.doc_id, 0)
        covered[r.doc_id] = r.start + r.length
    assert max(used.values()) <= 64 and len(covered) == docs.count()


def test_repeats_match_a_plain_search(docs):
    length, seen = 200, {}
    whole = [(t or "").encode() for t in texts()] + [b"no id"]
    for t in whole:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    expected = []
    for t in whole:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        expected.append(bytes(b for i, b in enumerate(t) if i not in gone))
    found = {r.rest.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, length).collect()}
    assert [found[i] for i in [*range(len(texts())), None]] == expected


def test_simhash_groups_match_all_pairs(docs):
    rows = simhash.near_duplicates(docs.dropna(subset=["doc_id"])).collect()
    prints = {r.doc_id: r.fingerprint & (2 ** 64 - 1) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            group[i] = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in rows} == group


def test_fingerprints_match_a_plain_count(docs):
    def plain(text: str | None) -> int:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64)
                   if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    rows = simhash.near_duplicates(docs).collect()
    found = {r.doc_id: r.fingerprint & (2 ** 64 - 1) for r in rows}
    assert found == {None: plain("no id")} | {i: plain(t) for i, t in enumerate(texts())}


def test_anchors_bring_all_near_values_together():
    draw = random.Random(5)
    for _ in range(300):
        value = draw.getrandbits(64)
        other = value
        for bit in draw.sample(range(64), 3):
            other ^= 1 << bit
        rows, found = simhash.anchors(np.array([value, other], dtype=np.uint64))
        assert set(found[rows == 0].tolist()) & set(found[rows == 1].tolist())


def test_nearest_vectors_include_ties_and_skip_odd_ones(spark):
    draw = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(200, 16)))]
    rows += [(300, rows[0][1]), (301, None), (302, [0.0] * 16), (303, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=5).collect()
    vectors = dict(rows[:201])
    hits = 0
    for query in range(0, 200, 20):
        scores = sorted((-float(np.dot(vectors[query], v)), i) for i, v in vectors.items()
                        if i != query)
        hits += len({i for _, i in scores[:5]} & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 45 and not {301, 302, 303} & {r.vec_id for r in found}


def test_byte_bpe_matches_the_library(spark, docs):
    import tiktoken

    path = tokenizer_file(None, byte_bpe.RANK_FILE)
    library = tiktoken.Encoding("test", mergeable_ranks=byte_bpe.read_ranks(path),
                                special_tokens={}, pat_str=byte_bpe.PATTERN.replace(
                                    r"[^\p{IsWhite_Space}", r"[^\s").replace(
                                    r"\P{IsWhite_Space}", r"\S").replace(
                                    r"\p{IsWhite_Space}", r"\s"))
    draw = random.Random(7)
    letters = ["".join(draw.choice(some) for _ in range(n)) for n in (60, 499, 501, 300_000)
               for some in ("a", "ab", "etaoin", "!é!", "日本語")]
    signs = ["!!", "!", "\0\x01", "a\u2028 b"]
    odd = spark.createDataFrame([(0, t, "", 0) for t in [*letters, *signs]], SCHEMA)
    found, coder = byte_bpe.encoded(spark, docs.union(odd), path)
    for r in found.select("row.text", "ids", coder.decode(F.col("ids")).alias("back")).collect():
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")


def test_byte_bpe_holds_few_words_as_objects():
    words = pa.array([[f"w{i}" for i in range(n)] for n in [0, 150_000, 3, *[1_000] * 1_000]])
    known = {f"w{i}": str(i) for i in range(0, 150_000, 2)}
    tracemalloc.start()
    try:
        found = byte_bpe._all_with_known(words, known, "")
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
    assert found[:3].to_pylist()[::2] == [[], ["0", "=w1", "2"]]
    assert len(found) == len(words) and found[-1].as_py()[-2:] == ["998", "=w999"]


def test_rules_reject_symbols_and_keep_prose(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [(1, prose, "", 0), (2, prose.replace(" ", " ### "), "", 0), (3, None, "", 0)]
    found = cascade.judged(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.row.doc_id: r.kept for r in found} == {1: True, 2: False, 3: False}


def test_rule_counts_match_a_plain_count(docs):
    def plain(text: str | None) -> tuple[int, ...]:
        def split(part: str) -> list[str]:
            return re.findall(r"[^\x20\x09-\x0D]+", part)

        words, lines = split(text or ""), [x for x in (text or "").split("\n") if split(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered))

    more = ["a b\na b\n\n \na b\na b ", "# * $ x%y\n" * 9, "one two three four five six 7 8 " * 3]
    extra = docs.sparkSession.createDataFrame([(100 + i, t, "", 0) for i, t in enumerate(more)],
                                              SCHEMA)
    expected = {i: plain(t) for i, t in [*enumerate(texts()), *enumerate(more, 100)]}
    for r in cascade.judged(docs.dropna(subset=["doc_id"]).union(extra)).collect():
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == expected[r.row.doc_id]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_surrogates_keep_references_and_distinctness(spark):
    # Invented personal data.
    text = "Frau Anna Muster wrote to a.b@mail.example.com and c@mail.example.com from 10.1.2.3"
    rows = [(1, text, "", 0), (2, "mail a.b@mail.example.com", "", 0), (3, None, "", 0)]
    found = {r.rest.doc_id: r.text for r in surrogates.with_surrogates(
        spark.createDataFrame(rows, SCHEMA), "key").collect()}
    mails = [w for w in found[1].split() if "@" in w]
    assert len(set(mails)) == 2 and found[2] == f"mail {mails[0]}" and found[3] is None
    assert "Muster" not in found[1] and "10.1.2.3" not in found[1]


def test_classifiers_learn_and_take_empty_tables(spark):
    prose = [f"line {i} of common prose with other{i} words" for i in range(200)]
    bad = {i for i in range(200) if i % 4 == 0}
    rows = [(i, t + (" vile nasty" if i in bad else ""), "", 0) for i, t in enumerate(prose)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    assert model.score("a vile nasty text") > 0.5 > model.score("a common text")
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score("x") < 0.5
    lines = line_quality.fit_lines([t.encode() for t in prose[:50]] + [b"### $$$ ###\n%%"] * 50,
                                   np.repeat([1, 0], 50))
    assert lines.quality([b"some common prose with words"])[0] > 0.5 > lines.quality([b"### $$"])[0]
