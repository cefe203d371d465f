"""The prefix trie against one built node by node."""

from __future__ import annotations

import hashlib
import random
import re

from vitrina.llm import prefix_trie


def brute_trie(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node from the definition, for conversations given as lists of (role, text)."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)

    def words(node: tuple) -> int:
        return len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    found = set()
    children = {node: [m for m in members if m and m[:-1] == node] for node in members}
    for node, own in members.items():
        subtree = [m for m in members if m[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in own if len(convs[c]) == len(node))))
        found.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                   sum(not children[m] for m in subtree), sum((len(members[m]) - 1) * words(m) for m in subtree),
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_trie_matches_its_definition(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "LIST", 16)  # several parts in one list
    monkeypatch.setattr(prefix_trie, "SPAN", 4)
    draw = random.Random(5)
    convs = {conv: [(draw.choice("ab"), draw.choice(["", "one", "two words"])) for _ in range(draw.choice([1, 2, 3, 9]))] for conv in range(60)}
    long = [("a", f"turn {k % 3}") for k in range(40)]
    convs |= {1000 + k: long[:40 - k % 4] for k in range(30)} | {2000: long[:16] + [("b", "x y z")] * 5}
    rows = [(c, n, role or None, text or None, 1) for c, turns in convs.items() for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position int")
    assert set(map(tuple, prefix_trie.prefix_trie(turns).collect())) == brute_trie(convs)


def test_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    same = [(1, None, "u", "first"), (1, 0, "u", "x"), (1, 0, "u", "x"), (None, 0, "u", "y"), (2, None, "u", "first"), (2, 5, "u", "x")]
    nodes = {(r["conv_id"], r["depth"]): r for r in prefix_trie.prefix_trie(spark.createDataFrame(same, schema)).collect()}
    assert sorted(nodes) == [(1, 0), (1, 1), (1, 2), (1, 3)]
    assert [nodes[1, d]["n_convs"] for d in range(4)] == [2, 2, 2, 1]
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
