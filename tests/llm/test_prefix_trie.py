"""The trie of conversations against one built from all prefixes, also when ranges share long edges."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from starhouse.llm.prefix_trie import ZFastTrie, conversation_steps, fattest, prefix_trie


def every_prefix(rows):
    """Nodes by brute force; ``rows`` are (conv_id, turn, role, text)."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(own)) for conv, own in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if paths[c] == node)
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_all_prefixes(spark, seed):
    # The turns are made up for the test: few different ones, so that paths branch, end within others and repeat.
    draw = random.Random(seed)
    rows = [(conv, turn, draw.choice(["user", None]), draw.choice(["hello there", "", None, "a b\nc"])) for conv in range(150) for turn in range(draw.randint(1, 7))]
    rows += [(1000 + i, turn, "user", "same") for i in range(60) for turn in range(40 + i % 3)]
    rows += [(5, None, "system", "turn without number"), (None, 1, "user", "no conversation")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = prefix_trie(conversation_steps(table)).collect()
    assert sorted(map(tuple, found), key=str) == every_prefix(rows)


def test_empty_and_turnless_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(conversation_steps(none)).count() == 0
    turnless = spark.createDataFrame([(70_000, []), (3, [])], "conv_id long, steps array<string>")
    assert [tuple(r)[:7] for r in prefix_trie(turnless).collect()] == [(3, 0, None, 2, 0, 1, 0)]


def test_paths_leave_the_trie_where_they_differ():
    assert [fattest(0, 5), fattest(4, 5), fattest(5, 7), fattest(3, 12)] == [4, 5, 6, 8]
    step = lambda text: b"".join(c.encode() * 20 for c in text)
    trie = ZFastTrie()
    trie.insert([(step(p), 1, n, "") for n, p in enumerate(["abcdefgh", "abcx", "abc", "abcdefgi", "b"])])
    deepest = {"abcdefgh": 8, "abcdefgz": 7, "abcd": 3, "ab": 0, "zz": 0, "": 0, "bb": 1}
    assert {p: trie.locate(step(p)).depth for p in deepest} == deepest
    assert len(trie.nodes) == 7
