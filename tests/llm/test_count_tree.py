"""Links by shared word shingles against a comparison of all pairs. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from geotally.llm.count_tree import across_components, least_apart, parities, points, similar_documents


def shingle_set(text: str | None, size: int) -> frozenset[str]:
    words = (text or "").lower().split()
    size = min(size, len(words))
    return frozenset(" ".join(words[i: i + size]) for i in range(len(words) - size + 1)) if size else frozenset()


def components_by_search(texts: list[str | None], size: int) -> list[int]:
    sets = [shingle_set(t, size) for t in texts]
    home = list(range(len(texts)))

    def top(i: int) -> int:
        while home[i] != i:
            i = home[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((top(i), top(j)))
                home[y] = x
    return [top(i) for i in range(len(texts))]


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    texts = [" ".join(prose(rng.randint(1, 90))) for _ in range(60)]
    # Groups of near copies, chains of small changes, and many texts on one template around the limit.
    for size, copies in ((60, 40), (25, 30), (200, 30), (6, 10)):
        last = first = prose(size)
        for i in range(copies):
            last = (first if i % 2 else last).copy()
            last[rng.randrange(size)] = f"new{rng.randrange(50)}"
            texts.append(" ".join(last))
    template = prose(160)
    for _ in range(150):
        at = rng.randrange(120)
        texts.append(" ".join(template[:at] + prose(rng.randint(4, 40)) + template[at + 20:]))
    texts += [texts[70], texts[70].upper(), None, "", " \t", "one", "One", "one one one one one one one"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [5, 2])
def test_components_equal_a_search_of_all_pairs(spark, size):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, n int").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, size).collect()}
    assert found == {i: (len(shingle_set(t, size)), c) for i, (t, c) in enumerate(zip(texts, components_by_search(texts, size)))}


def test_null_and_repeated_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (4, text), (4, "a b c"), (2, "a b c"), (9, text + " more"), (9, text + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id) for r in similar_documents(docs).collect())
    assert found == [(0, None), (2, 2), (4, 2), (4, 4), (9, 4), (9, 4)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_long_unrelated_texts_in_one_tree_make_no_pairs(spark):
    texts = [" ".join(f"t{i}w{k}" for k in range(9000)) for i in range(12)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string")
    sets = points(docs, 5).where("busy is null").withColumnsRenamed({"doc_id": "id", "n_shingles": "n"})
    trees = spark.range(13).selectExpr("0L as shingle", "id", "id as component")
    assert [tuple(r) for r in across_components(trees, sets, 80).collect()] == [(0, 12)]


def test_parities_never_overstate_a_difference():
    runs = np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64)
    for start, n_a, n_b in ((0, 1, 1), (0, 255, 256), (3, 500, 520), (100, 1000, 4200), (40, 4000, 4100)):
        a, b = runs[:n_a], runs[start: start + n_b]
        assert least_apart(parities(a), parities(b)) <= len(np.setxor1d(a, b))
