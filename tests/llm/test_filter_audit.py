"""The filter audit against plain counting; all texts are made up for the test."""

from __future__ import annotations

import random
from itertools import permutations

from tallyspark.llm import filter_audit


def _failed(text: str, doc_id: int | None, firsts: dict[str, int]) -> str:
    words = text.split()
    out = "A" if len(words) < 200 else ""
    out += "B" if 100 * len(set(words)) < 50 * len(words) else ""
    out += "C" if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text) else ""
    out += "D" if set(text) & set("#$%&*|") else ""
    return out + ("E" if doc_id is not None and firsts[text] < doc_id else "")


def _texts() -> list[str]:
    pick = random.Random(8)
    words = ["".join(pick.choice("abcdé") for _ in range(5)) for _ in range(400)]
    base = " ".join(words)
    texts = ["", "short", "x " * 300, base, base + " #", "É" * 50 + base, base.replace("a", "A"), base[:-1], base + "a"]
    return texts + [base[:k] for k in range(0, len(base), 97)]


def test_audit_equals_counting(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 9_000)  # many ranges, and several tries in each task
    pick, texts = random.Random(9), _texts()
    docs = [(k, pick.choice(texts[:4]) if k % 3 else pick.choice(texts), pick.choice(["en", "de", None, ""]), "x") for k in range(900)]
    docs += [docs[5], (None, texts[3], "en", "x"), (901, None, "fr", "x")]
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 900, 3)] + [(9, None, None), (None, 1, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, mask string").repartition(5)
    said = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit_filters(filter_audit.filter_masks(frame), said).collect()}

    firsts: dict[str, int] = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            firsts[text or ""] = min(doc_id, firsts.get(text or "", doc_id))
    good, toxic = {k for k, q, _ in labels if q == 1 and k is not None}, {k for k, _, t in labels if t == 1 and k is not None}
    parts: dict[str, list] = {}
    for doc_id, text, lang, _ in docs:
        parts.setdefault(lang or "", []).append((doc_id, _failed(text or "", doc_id, firsts)))
    assert len(found) == 600 * len(parts)
    for part, rows in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        want = {}
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [k for k, failed in left if letter in failed]
                left = [(k, failed) for k, failed in left if letter not in failed]
                fails = sum(letter in failed for _, failed in rows)
                total[letter] += len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), fails - len(gone), sum(f == letter for _, f in rows),
                                                    len(good & set(gone)), sum(k in toxic for k in gone))
        for (_, order, step), figures in want.items():
            assert found[part, order, step] == (*figures, total[order[step - 1]])


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.filter_masks(docs), labels).count() == 0


def test_ranges_split_texts_that_share_a_long_beginning():
    same = b"a" * 100
    ranges = filter_audit.TextRanges([(same, 10)] * 8 + [(b"b", 10), (b"c", 10)], 10 * filter_audit.TRIE_BYTES)
    assert len({ranges.number(same + b"%d" % k) for k in range(200)}) == 8
    assert ranges.number(b"b") != ranges.number(b"c") and ranges.number(b"") < ranges.number(b"b9") < ranges.number(b"cc")
