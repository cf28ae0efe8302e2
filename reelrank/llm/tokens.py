"""Token ids of whole texts from a tokenizer file, encoding each distinct word only once.

The tokenizer must drop white space and never join characters across it (a word-level BPE with
word ends). A text's ids are then its words' ids in a row, and a worker keeps those of the
words that it has met.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

WORD_TOKENIZER = "word_bpe_49k.json"
MAX_KEPT_WORDS = 500_000
TEXT_BYTES_PER_STEP = 4 << 20

# One run of Latin letters, perhaps closed by marks: each of the two is one piece, which the
# tokenizer's merges take as it is, without the costly search for normal forms and pieces.
PLAIN_WORD = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([.,;:!?]*)")


def byte_signs() -> dict[int, int]:
    """The character by which byte-level vocabularies write each byte: visible Latin-1
    characters stand for themselves, the others for characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


BYTE_SIGNS = byte_signs()


def tokenizer_file(folder: str | None, name: str) -> str:
    """The path of tokenizer ``name`` in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts (UTF-8 bytes) to ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """The ids of each text in turn; a missing text has none."""
        at = 0
        while at < len(texts):
            words, size = [], 0
            while at < len(texts) and size < TEXT_BYTES_PER_STEP:
                text = texts[at] or b""
                words.append(self._words(text))
                size += len(text)
                at += 1
            distinct = set(chain.from_iterable(words))
            new = distinct.difference(self.known)
            if new:
                if len(self.known) + len(new) > MAX_KEPT_WORDS:
                    self.known = {w: self.known[w] for w in distinct.difference(new)}
                self._learn(list(new))
            for own in words:
                yield b"".join(map(self.known.__getitem__, own))

    @staticmethod
    def _words(text: bytes) -> list[bytes]:
        # Lower case here means fewer distinct words. Before a combining mark (U+0300 to
        # U+036F) the tokenizer must see the letter's own case, as it composes them first.
        if b"\xcc" in text or b"\xcd" in text:
            return text.split()
        return text.lower().split()

    def _learn(self, words: list[bytes]) -> None:
        merged, other = self.tokenizer.model.tokenize, []
        for word in words:
            match = PLAIN_WORD.fullmatch(word)
            if match:
                letters, marks = match.groups()
                if not letters.isascii():
                    letters = letters.decode().lower().encode()
                found = merged(letters.decode("latin-1").translate(BYTE_SIGNS))
                if marks:
                    found += merged(marks.decode())
                self.known[word] = struct.pack(f"<{len(found)}I", *[t.id for t in found])
            else:
                other.append(word)
        if other:
            found = self.tokenizer.encode_batch_fast(
                [w.decode("utf-8", "replace") for w in other], add_special_tokens=False)
            for word, encoding in zip(other, found, strict=True):
                self.known[word] = struct.pack(f"<{len(encoding.ids)}I", *encoding.ids)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file, so that its words outlive a task."""
    return WordEncoder(path)
