"""Byte-level BPE from a rank file: a fold of DataFrame functions merges the bytes of each word.

A word starts as its bytes, and the fold merges the adjacent pair of lowest rank until none is
left. The ranks are a literal hash table: an array in which each pair of ids has two possible
places. Most words of a corpus are few, so the commonest distinct words are folded once and
looked up afterwards; the other words are folded where they stand. A fold's time grows with the
square of a word's length, so words beyond ``LONGEST_FOLDED`` are left to the tiktoken library,
which gives the same ids.
"""

from __future__ import annotations

import base64
import random
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
           r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
PLACES = 1 << 18
KEPT_WORDS = 250_000
SHARE_COUNTED = 0.1
LONGEST_FOLDED = 500
# Words that a Python worker holds as objects at a time, or those of one text.
WORDS_AT_ONCE = 100_000
NO_PIECE = 65_535
NO_RANK = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank (and id) of each piece of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def pair_table(ranks: dict[bytes, int]) -> list[int]:
    """All pairs of pieces that make a piece, hashed into ``PLACES`` places. An entry holds left
    id, right id and merged id in 16 bits each; each pair is at one of its two places."""
    table = [0] * PLACES
    draw = random.Random(1)
    for piece, merged in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is None or right is None:
                continue
            entry = (left << 32) | (right << 16) | merged
            for _ in range(1000):
                places = _places(entry >> 16)
                free = [p for p in places if not table[p]]
                place = free[0] if free else draw.choice(places)
                table[place], entry = entry, table[place]
                if not entry:
                    break
            else:
                raise ValueError("the pairs do not fit into the table")
    return table


def _places(pair: int) -> tuple[int, int]:
    code = xxhash.xxh64_intdigest(pair.to_bytes(8, "little"), 42)
    code -= (code >> 63) << 64
    return code % PLACES, (code >> 32) % PLACES


def numbers(values: list[int]) -> Column:
    """A literal array, parsed once when the query is planned."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


class ByteBpe:
    """Encoding and decoding expressions for one rank file (fewer than 65,536 pieces)."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.pairs = numbers(pair_table(ranks))
        self.path = path
        self.bytes = numbers([ranks[bytes([b])] for b in range(256)])
        by_id = {i: piece for piece, i in ranks.items()}
        self.pieces = F.split(F.lit(",".join(by_id.get(i, b"").hex()
                                             for i in range(max(by_id) + 1))), ",")

    def _ranked(self, pairs: Column) -> Column:
        """An array of pairs (left id and right id in 16 bits each) as entries of the fold: the
        rank of the piece that the pair makes, or ``NO_RANK``, above the left id."""
        def entry(pair: Column) -> Column:
            code = F.xxhash64(pair)
            found = F.filter(F.transform(
                F.array(code, F.shiftright(code, 32)),
                lambda place: F.get(self.pairs, place.bitwiseAND(F.lit(PLACES - 1)).cast("int"))),
                lambda own: F.shiftright(own, 16) == pair)
            rank = F.coalesce(F.get(found, F.lit(0)).bitwiseAND(F.lit(65_535)), F.lit(NO_RANK))
            return F.shiftleft(rank, 16) + F.shiftright(pair, 16)

        return F.transform(pairs, entry)

    def fold(self, word: Column) -> Column:
        """The ids of one word: merge the pair of lowest rank, the first of equals, again and
        again. A piece's rank is its id. Both ends are marked by an id that no piece has."""
        def bound(value: Column, use) -> Column:
            return F.transform(F.array(value), use)[0]

        octets = bound(F.hex(word), lambda digits: F.transform(
            F.array_repeat(F.lit(0), F.octet_length(word)), lambda _, i: F.get(
                self.bytes, F.conv(F.substring(digits, 2 * i + 1, F.lit(2)), 16, 10).cast("int"))))
        end = F.array(F.lit(NO_PIECE).cast("long"))
        start = bound(F.concat(end, octets, end), lambda ids: self._ranked(F.transform(
            ids, lambda own, i: F.shiftleft(own, 16) + F.coalesce(F.get(ids, i + 1),
                                                                  F.lit(NO_PIECE)))))

        def merged(state: Column, least: Column) -> Column:
            new = F.shiftright(least, 16)
            return bound(F.array_position(state, least).cast("int"), lambda at: F.concat(
                F.slice(state, F.lit(1), at - 2),
                self._ranked(F.array(
                    F.shiftleft(F.get(state, at - 2).bitwiseAND(F.lit(65_535)), 16) + new,
                    F.shiftleft(new, 16) + F.get(state, at + 1).bitwiseAND(F.lit(65_535)))),
                F.slice(state, at + 2, F.size(state))))

        def step(state: Column, _: Column) -> Column:
            return bound(F.array_min(state), lambda least: F.when(
                least >= NO_RANK << 16, state).otherwise(merged(state, least)))

        return F.aggregate(
            F.array_repeat(F.lit(0), F.octet_length(word)), start, step,
            lambda state: F.transform(F.slice(state, F.lit(2), F.size(state) - 2),
                                      lambda own: own.bitwiseAND(F.lit(65_535))))

    def common_words(self, docs: DataFrame, size: int = KEPT_WORDS) -> dict[str, str]:
        """The ids, as text, of the ``size`` commonest words in a sample of ``docs``. They save
        work and never change a result."""
        tasks = 4 * docs.sparkSession.sparkContext.defaultParallelism
        words = (docs.select("text").sample(SHARE_COUNTED, seed=1)
                 .select(F.explode(words_of(F.col("text"))).alias("word"))
                 .filter(F.octet_length("word") <= LONGEST_FOLDED)
                 .groupBy("word").count().orderBy(F.desc("count"), "word").limit(size))
        # Without a short name the column would be called after the whole literal table.
        ids = F.array_join(self.fold(F.col("word")), " ").alias("ids")
        return dict(words.select("word").repartition(tasks, "word").select("word", ids).collect())

    def encode(self, text: Column, known: dict[str, str]) -> Column:
        """The ids of a text as an array, given those of :meth:`common_words`."""
        path = self.path

        @F.arrow_udf("array<string>")
        def looked_up(words: pa.Array) -> pa.Array:
            return _all_with_known(words, known, path)

        ids = F.transform(looked_up(words_of(text)), lambda part: F.when(
            F.startswith(part, F.lit("=")),
            F.array_join(self.fold(F.substring(part, 2, 1 << 30)), " ")).otherwise(part))
        return F.when(F.length(text) > 0, F.split(F.array_join(ids, " "), " ")
                      .cast("array<int>")).otherwise(F.array().cast("array<int>"))

    def decode(self, ids: Column) -> Column:
        """The bytes of an array of ids: its pieces one after the other."""
        return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(self.pieces, i)), ""))


@lru_cache(maxsize=1)
def _library(path: str) -> tiktoken.Encoding:
    """The library's encoder for single words."""
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(path),
                             special_tokens={})


def _with_known(words: list[str], known: dict[str, str], path: str) -> list[str]:
    """The words in order, each run of known or very long ones as its ids and each other one after
    a "="."""
    parts, run = [], []
    for word, ids in zip(words, map(known.get, words), strict=True):
        if ids is None and len(word.encode()) > LONGEST_FOLDED:
            ids = " ".join(map(str, _library(path).encode_ordinary(word)))
        if ids is not None:
            run.append(ids)
            continue
        if run:
            parts.append(" ".join(run))
            run = []
        parts.append("=" + word)
    return [*parts, " ".join(run)] if run else parts


def _all_with_known(words: pa.Array, known: dict[str, str], path: str) -> pa.Array:
    """:func:`_with_known` of each text's words. An Arrow batch can hold millions of words, so only
    some texts at a time have theirs as Python objects."""
    sizes = words.value_lengths().fill_null(0).to_numpy()
    ends = sizes.cumsum(dtype=np.int64)
    flat, parts, at = words.flatten(), [], 0
    while at < len(ends):
        start = int(ends[at] - sizes[at])
        stop = max(at + 1, int(np.searchsorted(ends, start + WORDS_AT_ONCE, "right")))
        own = flat.slice(start, int(ends[stop - 1]) - start).to_pylist()
        cuts = [0, *(ends[at:stop] - start).tolist()]
        parts.append(pa.array([_with_known(own[a:b], known, path) for a, b in pairwise(cuts)],
                              pa.list_(pa.string())))
        at = stop
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))


def words_of(text: Column) -> Column:
    """The words that are encoded apart: all matches of the tokenizer's split pattern."""
    return F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))


def encoded(spark: SparkSession, docs: DataFrame, path: str) -> tuple[DataFrame, ByteBpe]:
    """``row`` (a struct of the columns of ``docs``) and the ``ids`` of each text by the ranks in
    ``path``, with the coder that decodes them. Null and empty texts have no ids; an empty table
    gives no rows; repeated rows stay."""
    coder = ByteBpe(path)
    known = coder.common_words(docs)
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       coder.encode(text, known).alias("ids")), coder
