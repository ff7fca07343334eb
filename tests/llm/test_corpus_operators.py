"""Corpus operators against plain versions of themselves; all texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import (chunk_encoding, decontamination, graphs, hashing, line_templates,
                            piece_counts, preferences, quality, toxicity, vector_forest)

DOCS = "doc_id long, text string, score string, tokens string"


def _words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(6)) for _ in range(n)]


def _docs(spark, texts: dict):
    return spark.createDataFrame([(k, v, None, "x") for k, v in texts.items()], DOCS)


@pytest.fixture(scope="module")
def texts():
    base = _words(300, 1)
    edited, other = list(base), list(base)
    edited[150] = "changed"
    other[::6] = _words(50, 2)
    return {1: " ".join(base), 2: " ".join(base).upper(), 3: " ".join(edited), 4: " ".join(other), 5: None, 6: "",
            7: " \n\t", 8: "one two", 9: "One  two", 10: " ".join(_words(40, 3) + base[100:160] + _words(40, 4))}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(80, 90), (7, 7)], "a long, b long")
    out = {r["node"]: r["component"] for r in graphs.connected_components(links).collect()}
    assert out == {**{k: 0 for k in range(51)}, 80: 80, 90: 80}


def test_benchmark_items_are_found_whole_and_edited(spark):
    item = _words(50, 5)
    edited = list(item)
    edited[25] = "changed"
    docs = _docs(spark, {1: " ".join(_words(33, 6) + item + _words(9, 7)), 2: " ".join(_words(7, 8) + edited),
                         3: " ".join(_words(300, 9)), 4: None, 5: "two words", 6: "here two words stand"})
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "Two words")], "item_id long, text string")
    rows = decontamination.find_benchmark_items(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]): r["start_word"] for r in rows} == {(1, 1): 33, (2, 1): 7, (5, 4): 0}
    assert decontamination.find_benchmark_items(docs, items.limit(0)).count() == 0


def test_edited_benchmark_items_are_found_wherever_the_edit_is():
    missed = 0
    for n, edit in ((47, 2), (50, 2), (54, 3)):
        for seed in range(100):
            item, pick = _words(n, 1000 + seed), random.Random(seed)
            at = pick.randrange(5, n - 5 - edit)
            text = " ".join(_words(pick.randrange(20), seed + 2000) + item[:at] + _words(edit, seed + 3000) + item[at + edit:] + _words(30, seed + 4000))
            finder = decontamination.ItemFinder([(1, " ".join(item))])
            missed += not finder.find(*hashing.hashed_words(*hashing.text_buffers(pa.array([text]))))
    assert missed == 0


def test_benchmark_similarity_does_not_depend_on_passes(spark, monkeypatch):
    common = _words(20, 70)
    texts = {k: " ".join(common + _words(20, k + 71)) for k in range(12)}
    docs = _docs(spark, {k: text.rsplit(" ", 2)[0] + " other end" for k, text in texts.items()})
    items = spark.createDataFrame(list(texts.items()), "item_id long, text string")

    def found():
        rows = decontamination.find_benchmark_items(docs, items).collect()
        return {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in rows}

    whole = found()
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 4)
    assert len(whole) == 12 and found() == whole


def test_quality_learns_to_tell_shouting(spark):
    good = {k: " ".join(_words(60, k)) + "." for k in range(80)}
    bad = {k + 100: " ".join(w.upper() + "!!" for w in _words(60, k + 100)) for k in range(80)}
    docs = _docs(spark, good | bad | {500: None, 501: ""})
    labels = spark.createDataFrame([(k, int(k < 100)) for k in (*range(60), *range(100, 160))], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all((scores[k] >= 0.5) == (k < 100) for k in (*range(60, 80), *range(160, 180)))
    assert scores[500] == scores[501] and 0 <= scores[500] <= 1


def test_toxicity_grammar_reads_clauses(spark):
    plain = toxicity.ClauseScorer({"fool": 0.9, "clod": 0.9}, {"fool": 0.9, "clod": 0.9, "foolproof": 0.05}).score
    toxic = ("You fool!", "He is such a fool", "a fool and a clod", "They killed you", "I'll strangle you", "We will hurt them.",
             "Ich werde dich töten", "je vais te tuer", "Yo te mataré")
    harmless = ("The fool is a tarot card.", "the fool " * 500, "you are not a fool", "He said they met a fool", "a foolproof plan. " * 500,
                "The joke will kill you", "to beat you at chess", "kill the process, then tell you", "I told you to kill the process",
                "We will never hurt you", "he said they killed him", "", None)
    assert [text for text in toxic if plain(text) < toxicity.THRESHOLD] == []
    assert [text for text in harmless if plain(text) >= toxicity.THRESHOLD] == []
    assert plain(None) == plain("") == plain("a foolproof plan") == 0 < plain("a fool")
    docs = _docs(spark, {k: ("you blorkish person" if k % 2 else "you decent person") for k in range(40)})
    labels = spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.learn_insults(docs, labels)).collect()
    assert all((r["score"] >= toxicity.THRESHOLD) == (r["doc_id"] % 2 == 1) for r in scores)
    assert toxicity.score_toxicity(docs.limit(0), ({}, {})).count() == 0


def test_boilerplate_lines_go_and_copies_stay(spark):
    notice = "Printed on page {} of the yearly report by the press office today"
    texts = {k: "\n".join([" ".join(_words(12, k)), notice.format(k), " ".join(_words(12, k + 50))]) for k in range(8)}
    copies = {k: "\n".join(" ".join(_words(12, s)) for s in (90, 91, 92)) for k in range(20, 28)}
    docs = _docs(spark, texts | copies | {40: None, 41: ""})
    out = line_templates.drop_boilerplate_lines(docs)
    assert out.columns == docs.columns
    kept = {r["doc_id"]: r["text"] for r in out.collect()}
    assert all(kept[k].split("\n") == texts[k].split("\n")[::2] for k in texts)
    assert all(kept[k] == copies[k] for k in copies) and kept[40] is None and kept[41] == ""


def test_boilerplate_of_many_lines_goes_despite_blank_lines_and_copies(spark):
    notice = [" ".join(_words(9, s)) for s in (200, 201, 202)]
    own = {k: " ".join(_words(40, k)) for k in range(8)}
    texts = {k: "\n".join([own[k], "", notice[0], "", *notice[1:]]) for k in own}
    article = [" ".join(_words(12, s)) for s in range(300, 320)]
    copies = {k: "\n".join([*article, notice[0]]) for k in range(20, 60)}
    edited = {k: "\n".join([*article[:k - 60], " ".join(_words(12, k)), *article[k - 59:], notice[0]]) for k in range(61, 75)}
    out = line_templates.drop_boilerplate_lines(_docs(spark, texts | copies | edited)).collect()
    kept = {r["doc_id"]: r["text"] for r in out}
    assert all(kept[k].split("\n") == [own[k], "", ""] for k in own)
    assert all(kept[k] == text.rpartition("\n")[0] for k, text in (copies | edited).items())


def test_short_boilerplate_lines_go_unless_they_hold_no_word(spark):
    texts = {k: "\n".join([" ".join(_words(30, k)), "Rights reserved.", " ".join(_words(30, k + 50)), "}", "17"]) for k in range(8)}
    kept = {r["doc_id"]: r["text"].split("\n") for r in line_templates.drop_boilerplate_lines(_docs(spark, texts)).collect()}
    for k, text in texts.items():
        assert kept[k] == [line for line in text.split("\n") if line != "Rights reserved."]


def test_boilerplate_goes_by_text_where_ids_repeat_or_lack(spark):
    notice = "Printed by the press office of the yearly report today"
    texts = [(k % 3 or None, " ".join(_words(12, k)) + "\n" + notice, k) for k in range(9)] + [(1, notice + "\nand more", 9)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lines int")
    kept = {r["lines"]: r["text"] for r in line_templates.drop_boilerplate_lines(docs).collect()}
    assert kept == {k: "and more" if k == 9 else text.split("\n")[0] for _, text, k in texts}
    assert line_templates.drop_boilerplate_lines(docs.limit(0)).count() == 0


def test_preferences_share_the_common_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "More"), (2, 0, "user", None)], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Go"), (3, 0, "assistant", "x")], schema)
    rows = {r["conv_id"]: r for r in preferences.preference_examples(chosen, rejected).collect()}
    one = rows[1]
    assert (one["shared_turns"], one["prompt"]) == (1, "<|user|>\nHi\n")
    assert [one["chosen"][a:b] for a, b in one["chosen_spans"]] == ["Hello"]
    assert [one["rejected"][a:b] for a, b in one["rejected_spans"]] == ["Go"]
    assert rows[2]["rejected"] == "" and rows[3]["prompt"] == "" and rows[3]["chosen_spans"] == []


def test_piece_counts_equal_greedy_cutting():
    pieces = [b" ", b"a", b"b", b"ab", b"abab", b" ab", b"babb", b"bb"]
    counter, pick = piece_counts.PieceCounter(pieces), random.Random(1)
    for _ in range(500):
        word = b" " + bytes(pick.choice(b"ab") for _ in range(pick.randrange(12)))
        rest, n = word, 0
        while rest:
            rest = rest[max(len(p) for p in pieces if rest.startswith(p)):]
            n += 1
        assert counter.count(word) == n
    assert counter.count(b" axb") == 1


def test_encoding_equals_the_library(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pick = random.Random(2)
    texts = {k: "".join(pick.choice(" \u2581ab\n\té😀Th") for _ in range(pick.randrange(40))) for k in range(300)} | {900: None, 901: "", 902: "x" * 5000}
    for row in chunk_encoding.encode_and_decode(_docs(spark, texts)).collect():
        ids = model.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert row["ids"] == ids and row["decoded"] == model.decode(ids)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8))
    vectors[10] = vectors[11]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, []), (None, [1.0] * 8)]
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    out = vector_forest.nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in out}
    assert len(found) == 15 * 5
    for query in range(0, 300, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(300), -scores))[:5]
        assert [found[query, k + 1] for k in range(5)] == best.tolist()
    assert vector_forest.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_deep_trees_find_the_nearest_of_clustered_vectors(spark):
    rng = np.random.default_rng(7)
    looked = []
    for rows in (4_000, 16_000):
        centres = rng.normal(size=(rows // 100, 16))
        vectors = np.repeat(centres, 100, axis=0) + rng.normal(scale=0.15, size=(rows, 16))
        forest, visits = vector_forest.tuned_forest(vectors[rng.permutation(rows)], rows, 20, 0.96)
        assert forest.depth >= 3
        looked.append(visits * rows / 2 ** forest.depth)
    assert looked[1] / 16_000 < 0.6 * looked[0] / 4_000  # a larger table is searched to a smaller share
    vectors = vectors[:6_000]
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found: dict[int, set[int]] = {}
    for row in vector_forest.nearest_vectors(frame, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(row["query_id"], set()).add(row["vec_id"])
    assert len(found) == 60 and all(len(near) == 20 for near in found.values())
    hits = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(near & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_large_leaves_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "BLOCK_ROWS", 7)
    test_nearest_vectors_equal_brute_force(spark)
