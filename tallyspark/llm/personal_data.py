"""Personal data in texts, also when it is disguised.

Email and network addresses, payment cards and phone numbers are first searched as written.
Two transducers then undo disguises: one maps look-alike letters and digits to plain ones and
drops invisible characters, the other writes spelled digits and replacements of "@" and "."
as the characters they stand for. Both keep track of where each piece came from, so what is
found in the plain text maps back to exact places of the original.

Only texts that hold something to undo are rewritten. All searches take time in proportion to
the text's length, whatever it holds.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import slices

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, int]  # start, number of the kind, end

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) <= 255


def _is_card(digits: list[int]) -> bool:
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(_DOUBLED[d] for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An "@" with a domain behind it and the longest name before it that no earlier address took."""
    free = 0
    at = text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                free = domain.end()
                yield start, free
        at = text.find("@", max(at + 1, free))


def plain_spans(text: str) -> list[Span]:
    """Undisguised data by start, then kind; matches that fail a kind's check are left out."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_is_byte, m.group().split(".")))]
    found += [(m.start(), 2, m.end()) for m in _DIGITS.finditer(text) if _is_card(_digits(m.group()))]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(found)


# Letters that look like Latin ones, each followed by its double: Cyrillic, then Greek.
_LOOK_ALIKES = (
    "аaеeоoрpсcуyхxіiјjѕsАAВBЕEКKМMНHОOРPСCТTУYХXІIЈJЅS"
    "οoαaνvρpιiκkυuΑAΒBΕEΖZΗHΙIΚKΜMΝNΟOΡPΤTΥYΧX")
# Soft hyphen, zero-width space, joiners, word joiner, byte order mark.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Hyphens, dashes and the minus sign; below, the no-break space, the one dot leader and the ideographic stop.
_DASHES = "\u2010\u2011\u2012\u2013\u2014\u2015\u2212"
_PLAIN = (
    dict(zip(_LOOK_ALIKES[::2], _LOOK_ALIKES[1::2]))
    | {chr(0xFEE0 + c): chr(c) for c in range(33, 127)}  # full-width forms
    | {c: str(int(c)) for c in map(chr, range(128, 1 << 16)) if c.isdecimal()}
    | dict.fromkeys(_INVISIBLE, "") | dict.fromkeys(_DASHES, "-") | {"\u00a0": " ", "\u2024": ".", "\u3002": "."})
_NOT_PLAIN = re.compile("[" + "".join(_PLAIN) + "]")

# Names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_OF = {name: str(k) for names in _DIGIT_NAMES for k, name in enumerate(names.split())}
_NAME_OF_DIGIT = "|".join(sorted(_DIGIT_OF, key=len, reverse=True))
#: Two digits in a row, of which the first is spelled, in lower case.
_TWO_DIGITS = re.compile(rf"(?:{_NAME_OF_DIGIT})[ ,.()-]{{1,3}}(?:{_NAME_OF_DIGIT}|[0-9])")
#: Six or more digits or groups of digits, of which the first or second is spelled.
_SPELLED = re.compile(
    rf"\b(?:plus[ -])?(?:[0-9]+[ ,.()-]{{1,3}})?(?:{_NAME_OF_DIGIT})(?:[ ,.()-]{{1,3}}(?:{_NAME_OF_DIGIT}|[0-9]+)){{5,}}\b", re.I)
_SPELLED_PART = re.compile(r"[^\W\d_]+|[0-9]+|[^\w]+")

_DOT_WORDS = "dot|punkt|punto|point"
_AT = r"\s?[\[({<]\s?(?:at|ät|arroba|arobase|@)\s?[\])}>]\s?|&#0*64;|&#x0*40;|&commat;|@"
_DOT = rf"\s?[\[({{<]\s?(?:{_DOT_WORDS}|\.)\s?[\])}}>]\s?|&#0*46;|&#x0*2e;|&period;|\.|\s(?:{_DOT_WORDS})\s"
#: A bare word "at" counts only before a name that ends in a spelled dot and one of these.
_ENDING = rf"\s(?:{_DOT_WORDS})\s(?:com|org|net|edu|gov|info|biz|io|eu|uk|us|de|at|ch|fr|be|es|mx|ar)\b"
_WORD = r"[A-Za-z0-9_%+-]+"
_ADDRESS = re.compile(
    rf"(?<![\w%+-]){_WORD}(?:(?:{_DOT}){_WORD}){{0,4}}(?:{_AT}|\sat\s(?=[\w-]+(?:(?:{_DOT})[\w-]+){{0,3}}{_ENDING}))"
    rf"{_WORD}(?:(?:{_DOT}){_WORD}){{1,5}}", re.I)
_ADDRESS_PART = re.compile(rf"(?P<at>{_AT}|\sat\s)|{_DOT}", re.I)
#: A text without any of these in lower case has no disguised address.
_ADDRESS_HINT = re.compile(rf"[\[({{<]\s?(?:at|ät|arroba|arobase|@|{_DOT_WORDS}|\.)\s?[\])}}>]|&#|&commat|&period|{_ENDING}")

Edit = tuple[int, int, str]  # start, end, what stands there instead


def _plain_characters(text: str) -> Iterator[Edit]:
    return ((m.start(), m.end(), _PLAIN[m.group()]) for m in _NOT_PLAIN.finditer(text))


def _address_signs(text: str) -> Iterator[Edit]:
    if not _ADDRESS_HINT.search(text.lower()):
        return
    for address in _ADDRESS.finditer(text):
        for part in _ADDRESS_PART.finditer(text, *address.span()):
            yield *part.span(), "@" if part["at"] else "."


def _spelled_digits(text: str) -> Iterator[Edit]:
    """Digits for their names. A number as long as a phone's gets the plus sign that phones have."""
    if not _TWO_DIGITS.search(text.lower()):
        return
    for number in _SPELLED.finditer(text):
        parts = [(m.span(), m.group().lower()) for m in _SPELLED_PART.finditer(text, *number.span())]
        digits = [_DIGIT_OF.get(word, word) for _, word in parts if word in _DIGIT_OF or word.isdigit()]
        if len(set("".join(digits))) < 2:
            continue  # a word said over and over
        sign = "+" if parts[0][1] != "plus" and 9 <= len("".join(digits)) <= 15 else ""
        for k, (span, word) in enumerate(parts):
            if word == "plus":
                yield *span, "+"
            elif word in _DIGIT_OF or word.isdigit():
                yield *span, sign + _DIGIT_OF.get(word, word)
                sign = ""
            else:
                yield *span, "" if parts[k - 1][1] == "plus" else " "


class Rewritten:
    """A text after edits that knows where each of its characters came from."""

    def __init__(self, text: str, edits: Iterable[Edit]):
        pieces, done, length = [], 0, 0
        self.starts, self.ends, self.old_starts, self.old_ends = [0], [0], [0], [0]
        for start, end, new in edits:
            pieces += (text[done:start], new)
            length += start - done
            self.starts.append(length)
            self.old_starts.append(start)
            length, done = length + len(new), end
            self.ends.append(length)
            self.old_ends.append(end)
        self.text = "".join((*pieces, text[done:]))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The old place of characters ``start`` to ``end``; an edited piece counts as a whole."""
        k = bisect_right(self.starts, start) - 1
        first = self.old_starts[k] if start < self.ends[k] else self.old_ends[k] + start - self.ends[k]
        k = bisect_left(self.starts, end) - 1
        return first, self.old_ends[k] + max(end - self.ends[k], 0)


TRANSDUCERS = (_plain_characters, _address_signs, _spelled_digits)


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Data that shows once disguises are undone and overlaps none of ``plain``."""
    steps: list[Rewritten] = []
    for transducer in TRANSDUCERS:
        now = steps[-1].text if steps else text
        if edits := list(transducer(now)):
            steps.append(Rewritten(now, edits))
    found: list[Span] = []
    if steps:
        ends = [0, *accumulate((end for _, _, end in plain), max)]
        for start, kind, end in plain_spans(steps[-1].text):
            for step in reversed(steps):
                start, end = step.source(start, end)
            if ends[bisect_left(plain, (end,))] <= start:
                found.append((start, kind, end))
    return found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of each row's whole text, by start, then kind.

    A span has its ``kind`` (one of KINDS), ``start`` and ``end`` in characters, end exclusive,
    and whether it was ``disguised``. Disguised data that overlaps plain data isn't listed again.
    Null and empty texts have no spans. Repeated rows and null ids are kept as they are; other
    columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                spans, offsets = [], [0]
                for text in rows["text"].to_pylist():
                    if text:
                        plain = plain_spans(text)
                        spans += sorted([(*s, False) for s in plain] + [(*s, True) for s in disguised_spans(text, plain)])
                    offsets.append(len(spans))
                start, number, end, disguised = zip(*spans) if spans else ((),) * 4
                column = pa.StructArray.from_arrays(
                    [pa.array([KINDS[k] for k in number], pa.string()), pa.array(start, pa.int64()),
                     pa.array(end, pa.int64()), pa.array(disguised, pa.bool_())], ["kind", "start", "end", "disguised"])
                yield pa.record_batch([rows["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), column)],
                                      ["doc_id", "spans"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(
        find, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: plain spans counted by kind and as a digest, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
