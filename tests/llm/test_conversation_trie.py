"""The prefix tree against one built from dictionaries, with trees of all sizes and at every cut."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from recordflow.llm import conversation_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def found(spark, conversations, **options):
    rows = [(c, i, role, text, -1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, n_convs int")
    ids = spark.createDataFrame([(c, b"x") for c in conversations], "conv_id bigint, node binary")
    return sorted((tuple(row[c] for c in COLUMNS) for row in trie.prefix_tree(turns, ids, **options).collect()), key=repr)


def invented(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations with common openings, some equal, some the start of others, some without a turn."""
    pick = random.Random(seed)
    return {
        conv - 30: [(pick.choice(["user", ""]), " ".join("ab" * pick.randint(0, 2))) for _ in range(pick.choice([0, 1, 2, 3, 9]))]
        for conv in range(120)
    }


@pytest.mark.parametrize("tree_bytes", [1, 100, 1000, trie.TREE_BYTES])
def test_equals_plain_tree_wherever_trees_are_cut(spark, tree_bytes):
    for seed in (1, 2):
        conversations = invented(seed)
        assert found(spark, conversations, tree_bytes=tree_bytes) == plain(conversations)


def test_chains_cut_between_every_two_conversations(spark):
    """Each conversation goes on from the one before, so all nodes lie on every boundary."""
    conversations = {50 - n: [("user", f"turn {i}") for i in range(n)] for n in range(12)}
    assert found(spark, conversations, tree_bytes=1) == plain(conversations)


def test_odd_rows(spark):
    rows = [
        (1, None, None, "first"), (1, 0, "user", None), (2, 0, "", "first"), (2, 5, "user", ""), (2, 5, "user", ""),
        (None, 0, "user", "nobody's"), (3, 1, "user", "long " * 100_000), (4, 0, "a", "b"), (5, 0, "", "ab"),
    ]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    want = plain({
        1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", ""), ("user", "")], 3: [("user", "long " * 100_000)],
        4: [("a", "b")], 5: [("", "ab")],
    })
    assert sorted((tuple(row[c] for c in COLUMNS) for row in trie.prefix_tree(turns).collect()), key=repr) == want
    assert trie.prefix_tree(turns.limit(0)).collect() == []


def test_children_of_every_layout():
    """Nodes grow from sorted lists to tables of 256, and chains without a branch stay one node."""
    pick = random.Random(3)
    keys = {bytes([pick.randrange(256) for _ in range(3)]) for _ in range(20_000)} | {bytes([1, b, 7, 8]) for b in range(40)} | {b"", b"\x01"}
    tree = trie.RadixTree()
    for key in keys:
        tree.insert(key, key)
    seen, layouts, todo = set(), set(), [(b"", tree.root)]
    while todo:
        path, node = todo.pop()
        path += node.path
        layouts.add(type(node.children))
        if node.value is not None:
            assert node.value == path
            seen.add(path)
        below = list(node.children)
        assert node is tree.root or node.value is not None or len(below) > 1
        assert [child.path[0] for child in below] == sorted({child.path[0] for child in below})
        todo += [(path, child) for child in below]
    assert seen == keys and layouts == {trie.Sorted, trie.Indexed, trie.Full}
