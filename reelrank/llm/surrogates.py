"""Personal data and credentials in texts, each replaced by a keyed stand-in of the same type.

Equal entities get equal stand-ins in every text, so references stay intact; different ones get
different stand-ins. Without the key, a stand-in does not tell what it stands for.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.slices import bounded
from reelrank.session import ensure_checkpoint_dir

TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"),
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"),
}
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
FIRST_NAMES = {
    ("f", "latin"): ("Alma", "Clara", "Elena", "Greta", "Ida", "Julia", "Lena", "Marta", "Nora",
                     "Paula", "Rosa", "Vera"),
    ("m", "latin"): ("Adam", "Bruno", "Emil", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar",
                     "Paul", "Simon", "Victor"),
    ("f", "cyrillic"): ("Алла", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Игорь", "Олег", "Павел", "Роман", "Юрий"),
}
SYLLABLES = {
    "latin": ("ba", "bel", "cor", "da", "den", "fal", "gar", "hol", "ka", "kel", "lin", "lo",
              "mar", "mo", "nar", "ni", "or", "pel", "ra", "ren", "sal", "so", "tar", "ti", "val",
              "ven", "wal", "win", "yor", "zan", "zel", "zo"),
    "cyrillic": ("ба", "бе", "ва", "во", "га", "го", "да", "де", "жу", "зо", "ка", "ко", "ла",
                 "ле", "ма", "мо", "на", "не", "па", "по", "ра", "ро", "са", "со", "та", "то",
                 "фа", "фе", "ха", "че", "ша", "ши"),
}
NAME = r"[^\W\d_a-zа-яß-öø-ÿ][^\W\d_]+"
ENTITY = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<access_key>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b)"
    r"|(?P<credential>(?<=[=:\s\"'])(?:(?<=password=)|(?<=passwd=)|(?<=secret=)|(?<=token=)"
    r"|(?<=token = \")|(?<=secret = \")|(?<=password = \")|(?<=api_key = \")|(?<=api_key=)"
    r"|(?<=password: )|(?<=token: ))[^\s\"']{6,})"
    r"|(?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
    r"(?![\d]|\.\d))"
    r"|(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d))"
    r"|(?P<card>(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d))"
    rf"|(?P<person>\b(?:{'|'.join(GENDER)})\b\.? {NAME}(?: {NAME})?)")
HEXADECIMAL = "0123456789abcdef"
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
# What the numbers of payment cards start with.
CARD_PREFIX = re.compile(r"4|5[1-5]|2[2-7]|3[04-8]|6(?:011|4[4-9]|5)")
HINT = re.compile(rf"[0-9@=:]|AKIA|ASIA|\b(?:{'|'.join(GENDER)})\b")


def check_digit(digits: str) -> int:
    """The digit that makes a card number right after ``digits``."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return -(doubled + sum(map(int, digits[-2::-2]))) % 10


def is_card(text: str) -> bool:
    """Whether digits are a card number: a known start and the right check digit."""
    plain = re.sub(r"\D", "", text)
    return bool(CARD_PREFIX.match(plain)) and int(plain[-1]) == check_digit(plain[:-1])


def script_of(name: str) -> str:
    return "cyrillic" if re.search("[а-яА-Я]", name) else "latin"


class Surrogates:
    """Stand-ins under one key. ``attempt`` widens the space that names are drawn from."""

    def __init__(self, key: str, attempt: int = 0):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()
        self.attempt = attempt

    def number(self, *parts: object) -> int:
        text = "\0".join(map(str, (self.attempt, *parts)))
        return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), key=self.key,
                                              digest_size=32).digest(), "big")

    def permuted(self, kind: str, values: tuple[int, int], sizes: tuple[int, int]
                 ) -> tuple[int, int]:
        """A keyed permutation of all pairs below ``sizes`` (a Feistel network), so that different
        numbers never meet in one stand-in."""
        left, right = values
        for turn in range(0, 8, 2):
            left = (left + self.number(kind, sizes, turn, right)) % sizes[0]
            right = (right + self.number(kind, sizes, turn + 1, left)) % sizes[1]
        return left, right

    def digits(self, kind: str, text: str) -> str:
        """Other digits in the places of the digits of ``text``."""
        found = re.sub(r"\D", "", text)
        half = len(found) // 2
        sizes = 10 ** half, 10 ** (len(found) - half)
        left, right = self.permuted(kind, (int(found[:half] or 0), int(found[half:])), sizes)
        new = iter(f"{left:0{half}d}"[:half] + f"{right:0{len(found) - half}d}")
        return re.sub(r"\d", lambda _: next(new), text)

    def same_shape(self, kind: str, text: str) -> str:
        """Other letters and digits in the places of those of ``text``; hexadecimal stays so. All
        texts of one shape are permuted, so different ones stay different."""
        hexadecimal = re.fullmatch(r"[0-9a-f]+", text) is not None
        signs = [HEXADECIMAL if hexadecimal else next((a for a in ALPHABETS if sign in a), sign)
                 for sign in text]
        middle = len(text) // 2
        halves, sizes = [], []
        for own, part in ((signs[:middle], text[:middle]), (signs[middle:], text[middle:])):
            value, size = 0, 1
            for alphabet, sign in zip(own, part, strict=True):
                value, size = value * len(alphabet) + alphabet.index(sign), size * len(alphabet)
            halves.append(value)
            sizes.append(size)
        shape = "".join(alphabet[0] for alphabet in signs)
        out = ""
        for value, own in zip(self.permuted(kind + shape, tuple(halves), tuple(sizes)),
                              (signs[:middle], signs[middle:]), strict=True):
            part = ""
            for alphabet in reversed(own):
                value, at = divmod(value, len(alphabet))
                part = alphabet[at] + part
            out += part
        return out

    def surname(self, name: str, script: str) -> str:
        pick, syllables = self.number("surname", name), SYLLABLES[script]
        parts = []
        for _ in range(3 + self.attempt):
            pick, at = divmod(pick, len(syllables))
            parts.append(syllables[at])
        return "".join(parts).capitalize()

    def of(self, kind: str, text: str) -> str:
        """The stand-in of an entity."""
        return getattr(self, kind)(text)

    def email(self, text: str) -> str:
        name, _, host = text.lower().partition("@")
        letters, pick = "", self.number("mailbox", name, host)
        for _ in range(14):
            pick, at = divmod(pick, 26)
            letters += chr(97 + at)
        return f"{letters}@mail{self.number('host', host) % 10 ** 6}.example"

    def access_key(self, text: str) -> str:
        return text[:4] + self.same_shape("key", text[4:])

    def credential(self, text: str) -> str:
        return self.same_shape("credential", text)

    def address(self, text: str) -> str:
        a, b, c, d = map(int, text.split("."))
        left, right = self.permuted("address", (a * 256 + b, c * 256 + d), (65536, 65536))
        return ".".join(map(str, (*divmod(left, 256), *divmod(right, 256))))

    def phone(self, text: str) -> str:
        country = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d", text)[0]
        return country + self.digits("phone" + country, text[len(country):])

    def card(self, text: str) -> str:
        """The first digit stays, and the check digit is right."""
        plain = re.sub(r"\D", "", text)
        body = plain[0] + self.digits("card" + plain[0], plain[1:-1])
        new = iter(body + str(check_digit(body)))
        return re.sub(r"\d", lambda _: next(new), text)

    def person(self, text: str) -> str:
        """The title stays; a first name becomes one of the same gender and script."""
        title, *names = text.split(" ")
        new = [self.surname(names[-1], script_of(names[-1]))]
        if len(names) > 1:
            new.insert(0, self.first_name(names[0], GENDER[title.rstrip(".")]))
        return " ".join([title, *new])

    def first_name(self, name: str, gender: str) -> str:
        choices = FIRST_NAMES[gender, script_of(name)]
        return choices[self.number("first", gender, name) % len(choices)]

    def replacements(self, text: str) -> list[tuple[int, int, str, str]]:
        """Start, end, kind and stand-in of each entity of ``text`` in order. A person found by
        title is found again wherever the first or last name stands alone in the same text."""
        found = [(*m.span(), m.lastgroup, self.of(m.lastgroup, m[0])) for m in _entities(text)]
        names = {}
        for start, stop, kind, _ in found:
            if kind == "person":
                title, *own = text[start:stop].split(" ")
                if len(own) > 1:
                    names.setdefault(own[0], self.first_name(own[0], GENDER[title.rstrip(".")]))
        for start, stop, kind, _ in found:
            if kind == "person":
                last = text[start:stop].split(" ")[-1]
                names[last] = self.surname(last, script_of(last))
        if names:
            taken = iter([*found, (len(text), len(text), "", "")])
            now = next(taken)
            later = []
            for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, names))})\b", text):
                while now[1] <= m.start() < len(text):
                    now = next(taken)
                if m.end() <= now[0]:
                    later.append((*m.span(), "person", names[m[0]]))
            found = sorted(found + later)
        return found


def distinct_parts(kind: str, text: str) -> str:
    """What must stay distinct of an entity: the surname of a person, all of the others."""
    return text.split(" ")[-1] if kind == "person" else text.lower() if kind == "email" else text


def _entities(text: str) -> Iterator[re.Match]:
    if HINT.search(text):
        for m in ENTITY.finditer(text):
            if m.lastgroup != "card" or is_card(m[0]):
                yield m


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data and credentials in the texts of ``docs``.

    Returns per input row: ``rest`` (a struct of all columns but the text), ``text`` with the
    stand-ins, and ``kinds``, the type of each entity replaced, in order. Numbers, addresses, cards
    and credentials go through keyed permutations, so different ones never meet. Names and mail
    addresses are drawn from large spaces. All distinct entities of the table are listed and
    checked first: if two share a stand-in, the draw is repeated in a larger space.

    Texts without entities stay as they are, null and empty ones included. Repeated rows are treated
    alike. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            rows = {(m.lastgroup, distinct_parts(m.lastgroup, m[0]))
                    for text in batch.column(0).to_pylist() if text for m in _entities(text)}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string())
                                              for i in range(2)], ["kind", "entity"])

    def drawn(attempt: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def stand_ins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = Surrogates(key, attempt)
            for batch in batches:
                kinds, entities = (c.to_pylist() for c in batch.columns)
                new = [names.surname(e, script_of(e)) if k == "person" else names.of(k, e)
                       for k, e in zip(kinds, entities, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(new, pa.string())],
                                                 ["kind", "surrogate"])
        return stand_ins

    entities = (docs.select("text").mapInArrow(listed, "kind string, entity string").distinct()
                .checkpoint())
    for attempt in count():
        shared = (entities.mapInArrow(drawn(attempt), "kind string, surrogate string")
                  .groupBy("kind", "surrogate").count().filter("count > 1"))
        if shared.isEmpty():
            break

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Surrogates(key, attempt)
        for batch in bounded(batches, "text"):
            new, kinds = [], []
            for text in batch.column(1).to_pylist():
                own = names.replacements(text) if text else []
                kinds.append([kind for _, _, kind, _ in own])
                if own:
                    edges = [0, *(e for start, stop, _, _ in own for e in (start, stop)), len(text)]
                    kept = [text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
                    text = kept[0] + "".join(r[3] + k for r, k in zip(own, kept[1:], strict=True))
                new.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(new, pa.string()),
                 pa.array(kinds, pa.list_(pa.string()))], ["rest", "text", "kinds"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("rest"),
                       "text")
    kind = rows.schema["rest"].dataType.simpleString()
    return rows.mapInArrow(replaced, f"rest {kind}, text string, kinds array<string>")
