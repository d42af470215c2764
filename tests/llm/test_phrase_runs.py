"""Runs of a repeated phrase against a search over all starts and periods."""

import random

import pytest
from pyspark.sql import Row

from geotally.llm.phrase_runs import phrase_runs


def runs_by_search(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            inside, length = words[start:end], end - start
            shorter = any(inside[q:] == inside[:-q] for q in range(1, period))
            if length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts() -> list[str | None]:
    """Short phrases over few words, repeated and cut at random; then odd texts."""
    rng = random.Random(5)
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 7)):
            phrase = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
            words += (phrase * rng.randint(1, 9))[: rng.randint(1, 60)]
        texts.append(rng.choice(["", " ", "\t"]) + rng.choice([" ", "\n", "  "]).join(words))
    long = [f"w{i}" for i in range(9000)] + ["x", "y", "z"] * 40_000
    return [*texts, texts[3], texts[3], None, "", " \n", "one", "é é " * 8, " ".join(long)]


def test_runs_equal_a_search_over_all_periods(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([Row(doc_id=i, text=t, runs="other") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in phrase_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = [w for w in (text or "").translate(str.maketrans("\t\n", "  ")).split(" ") if w]
        runs = runs_by_search(words)
        repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].n_words == len(words)
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeats)
    assert [tuple(r) for r in found[len(texts) - 1].runs] == [(9000, 120_000, 3)]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, "a a a a a a a"), (7, "b"), (7, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.collapsed) for r in phrase_runs(docs).collect()) == [(0, "a"), (7, "b"), (7, "b")]
    assert phrase_runs(docs.limit(0)).count() == 0


def test_fewer_than_four_periods_are_refused(spark):
    with pytest.raises(ValueError):
        phrase_runs(spark.createDataFrame([(1, "a")], "doc_id long, text string"), times=3)
