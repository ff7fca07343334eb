"""Runs of repeating words against a search of all periods; all texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from tallyspark.llm import periodic_runs


def _all_runs(words: list, shortest: int = 0) -> list[tuple[int, int, int]]:
    """Every maximal stretch per period, unless a smaller period has it too."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(4 * period, shortest):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted(((a, b, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_all_periods():
    pick = random.Random(4)
    for _ in range(1500):
        words = [pick.randrange(pick.choice((1, 2, 3, 9))) for _ in range(pick.randrange(90))]
        for _ in range(pick.randrange(3)):  # plant a repetition
            part = [pick.randrange(4) for _ in range(pick.randrange(1, 14))]
            at = pick.randrange(len(words) + 1)
            words[at:at] = (part * 6)[:pick.randrange(3 * len(part), 6 * len(part) + 1)]
        found = periodic_runs.find_runs(np.array(words, dtype=np.int64), len(words))
        assert [tuple(r) for r in found.tolist()] == _all_runs(words), words


def test_every_row_gets_its_runs_and_its_collapsed_text(spark):
    song = "la\tla la  la la la end"
    long = " ".join(["so", "it", "goes"] * 7000)
    texts = [(1, song), (2, None), (3, ""), (4, " \n"), (5, "no runs here"), (5, "no runs here"), (None, long), (7, "a a a a")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts], "doc_id long, text string, runs string")
    rows = periodic_runs.periodic_runs(docs).collect()
    assert len(rows) == len(texts)
    by_id = {r["doc_id"]: r for r in rows}
    assert [tuple(r) for r in by_id[1]["runs"]] == [(0, 6, 1)] and by_id[1]["collapsed"] == "la end"
    assert [tuple(r) for r in by_id[None]["runs"]] == [(0, 21000, 3)] and by_id[None]["collapsed"] == "so it goes"
    assert [(by_id[k]["n_words"], by_id[k]["collapsed"]) for k in (2, 3, 4, 5, 7)] == [
        (0, ""), (0, ""), (0, ""), (3, "no runs here"), (4, "a a a a")]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    texts = [(1, "a a a a a a b c b c b c b c b c"), (2, "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    one, two = sorted(periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).collect())
    assert one[:6] == (1, 2, 6, 10, 2, 5000)
    assert two[:6] == (2, 0, None, None, None, None) and None not in two[6:]
