"""The prefix tree of conversations against a tree of dictionaries. All turns are made up for the tests."""

import random
from collections import defaultdict

import pytest

from geotally.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, key string"


def made_up_conversations() -> dict[int, list[tuple[str | None, str | None]]]:
    rng = random.Random(3)
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "ok"), ("user", ""), ("user", "ünïcode"), ("a", "b:c")]
    talks = {}
    for conv in range(0, 900, 3):
        talks[conv] = [rng.choice(turns[: rng.randint(1, 7)]) for _ in range(rng.randint(1, 6))]
    for conv in range(1000, 1200):  # one conversation repeated very often, and a long one
        talks[conv] = turns[:4]
    talks[5000] = [turns[i % 7] for i in range(500)]
    return talks


def tree(talks: dict[int, list]) -> dict[tuple[int, int], tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        path = tuple((role or "", text or "") for role, text in turns)
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    below = defaultdict(lambda: [0, 0, 0])
    for path in sorted(members, key=len, reverse=True):
        here = below[path]
        here[1] += here[0] == 0
        here[2] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            above = below[path[:-1]]
            above[0] += 1
            above[1] += here[1]
            above[2] += here[2]
    return {(min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), *below[p], sorted(ends[p])) for p, m in members.items()}


def result(nodes, ends) -> dict[tuple[int, int], tuple]:
    lists = defaultdict(list)
    for r in sorted(ends.collect(), key=lambda r: r.ended[0]):
        assert r.ended == sorted(r.ended)
        lists[r.conv_id, r.depth] += r.ended
    rows = nodes.collect()
    found = {(r.conv_id, r.depth): (*tuple(r)[2:], lists[r.conv_id, r.depth]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("shard", [7, 300, 1 << 20])
def test_nodes_equal_a_tree_of_dictionaries(spark, shard):
    talks = made_up_conversations()
    rows = [(c, i if i else None, role, text, "x", "y") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    silent = [(-4,), (7000,), (3,)]
    found = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "hi", "", "")], SCHEMA),
                        spark.createDataFrame(silent, "conv_id long"), shard=shard)
    assert result(*found) == tree(talks | {-4: [], 7000: []})


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 0, "u", "a", "", "")] * 2 + [(2, 0, "u", "a", "", "")]
    assert result(*prefix_trie(spark.createDataFrame(rows, SCHEMA))) == tree({1: [("u", "a")] * 2, 2: [("u", "a")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA))[0].count() == 0
