"""Personal data against plain patterns; all names, addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from tallyspark.llm import personal_data

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def _holds(kind: int, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == 1:
        return all(int(part) <= 255 for part in found.split("."))
    if kind == 2:
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def test_plain_spans_equal_the_patterns():
    pick = random.Random(5)
    for k in range(40_000):
        text = "".join(pick.choice(("a.@-", "1 5-4", "+1 (2)", ".12")[k % 4]) for _ in range(pick.randrange(45)))
        want = sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(PATTERNS)
                      for m in re.finditer(pattern, text) if _holds(kind, m.group()))
        assert personal_data.plain_spans(text) == want, text


def _disguised(text: str) -> list[tuple[str, str]]:
    found = personal_data.disguised_spans(text, personal_data.plain_spans(text))
    return [(personal_data.KINDS[kind], text[start:end]) for start, kind, end in found]


def test_disguises_map_back_to_the_source():
    for kind, said in [
        ("email", "ann.lee [at] example [dot] com"), ("email", "ann(at)mail.example.org"), 
        ("email", "ann dot lee at example dot co dot uk"), ("email", "ann&#64;example.com"), ("email", "ann@example punkt de"),
        ("email", "ａnn＠example．com"), ("email", "аnn@exаmple.com"), ("email", "a\u200bnn@exam\u200bple.com"),
        ("phone", "plus one 555 five five five one two one two"), ("phone", "fünf fünf fünf, eins zwei drei, vier fünf sechs"),
        ("card", "four" + " one" * 15), ("ip", "١٢.٣٤.٥٦.٧٨"),
    ]:
        assert _disguised(f"\u200bGood day: {said}, thanks") == [(kind, said)]


def test_ordinary_words_are_no_disguises():
    for text in ("Meet at noon. Dot the i's at home.", "one two three", "un " * 50, "Look [at] this here", "1, 2, 3, 4, 5, 6, 7, 8, 9",
                 "array[at].x", "ann@example.com and bob@example.com", "нет, это не адрес"):
        assert _disguised(text) == []


def test_long_texts_take_little_time():
    for text in ("a" * 300_000, "1." * 150_000, "+1 (" * 90_000, "a@" * 150_000, "one " * 80_000, "a[at]" * 60_000, "a[.]" * 60_000, "a dot " * 60_000, "(at)" * 60_000, "7" * 300_000):
        personal_data.disguised_spans(text, personal_data.plain_spans(text))


def test_every_row_has_its_spans(spark):
    texts = [(1, "é ann@example.com, +1 (222) 333-4444"), (2, None), (3, ""), (3, ""), (None, "1.2.3.4 and bob [at] example.com")]
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts], "doc_id long, text string, spans int")
    rows = personal_data.find_personal_data(docs).collect()
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in rows}
    assert len(rows) == 5 and spans == {
        1: [("email", 2, 17, False), ("phone", 19, 36, False)], 2: [], 3: [],
        None: [("ip", 0, 7, False), ("email", 12, 32, True)]}
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
