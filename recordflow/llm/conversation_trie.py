"""A prefix tree of conversations: which openings they share, and the tokens that sharing them would save.

Every turn gets an id of fixed width, so a conversation is a byte string and conversations with a common opening are
neighbours in byte order. Spark sorts them into ranges, and tasks build an adaptive radix tree from each run of
``TREE_BYTES`` of different conversations. Such runs cut through subtrees; the counts of a node add up over the trees
that hold a part of it, once the boundaries between neighbouring trees are put right, which takes one row per tree.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import stored

# A turn's id: 16 bytes of its SHA-256 and its number of words, big-endian.
DIGEST_BYTES = 16
TURN_BYTES = DIGEST_BYTES + 4
# Bytes of different conversations in one tree, some 200,000 turns. It bounds a task's memory whatever its partition holds.
TREE_BYTES = 4_000_000

NO_ENDS = hashlib.sha256(b"").hexdigest()


class Sorted:
    """Children under up to 16 bytes, in a sorted list."""

    def __init__(self) -> None:
        self.bytes = bytearray()
        self.nodes: list[Node] = []

    def get(self, byte: int) -> Node | None:
        at = bisect_left(self.bytes, byte)
        return self.nodes[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def put(self, byte: int, node: Node) -> Sorted | Indexed:
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
        elif len(self.bytes) == 16:
            return Indexed(zip(self.bytes, self.nodes)).put(byte, node)
        else:
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Indexed:
    """Children under up to 48 bytes: a table of 256 small numbers leads to them."""

    def __init__(self, children: Iterable[tuple[int, Node]]) -> None:
        self.places = bytearray(256)
        self.nodes: list[Node] = []
        for byte, node in children:
            self.put(byte, node)

    def get(self, byte: int) -> Node | None:
        return self.nodes[self.places[byte] - 1] if self.places[byte] else None

    def put(self, byte: int, node: Node) -> Indexed | Full:
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
        elif len(self.nodes) == 48:
            return Full((b, self.nodes[place - 1]) for b, place in enumerate(self.places) if place).put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[place - 1] for place in self.places if place)


class Full:
    """Children under any byte, each in its own place."""

    def __init__(self, children: Iterable[tuple[int, Node]]) -> None:
        self.nodes: list[Node | None] = [None] * 256
        for byte, node in children:
            self.nodes[byte] = node

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Full:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """The bytes from its parent to here, the value of the key that ends here, if any, and its children."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes, value: object = None) -> None:
        self.path = path
        self.value = value
        self.children: Sorted | Indexed | Full = Sorted()


def shared_bytes(a: bytes, b: bytes) -> int:
    """The length of the longest common start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTree:
    """Byte strings and their values, with single-child chains kept as one node."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children = node.children.put(key[at], Node(key[at:], value))
                return
            same = shared_bytes(child.path, key[at : at + len(child.path)])
            if same < len(child.path):
                fork = Node(child.path[:same])
                child.path = child.path[same:]
                fork.children = fork.children.put(child.path[0], child)
                node.children = node.children.put(key[at], fork)
                child = fork
            node, at = child, at + same
        node.value = value


_FIELDS = {
    "node": pa.binary(), "parent": pa.binary(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(),
    "ends_sha256": pa.string(), "first_key": pa.binary(), "last_key": pa.binary(),
}
_SCHEMA = pa.schema(list(_FIELDS.items()))
_DDL = ", ".join(f"{name} { {pa.binary(): 'binary', pa.int64(): 'bigint', pa.string(): 'string'}[kind]}" for name, kind in _FIELDS.items())
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def _names(key: bytes) -> list[bytes]:
    """A name for each turn-aligned start of ``key``, from the empty one on."""
    state = hashlib.sha256()
    names = [state.digest()[:DIGEST_BYTES]]
    for at in range(0, len(key), TURN_BYTES):
        state.update(key[at : at + TURN_BYTES])
        names.append(state.copy().digest()[:DIGEST_BYTES])
    return names


def _tree_rows(entries: list[tuple[bytes, tuple[int, int, str]]]) -> dict[str, list]:
    """The nodes of one tree, as if it were the only one, and a row with its first and last key.

    ``entries`` are sorted keys with (smallest conversation, conversations, digest of their ids). Only nodes on the way to
    the first and the last key can go on in other trees; they, and the parents of others that are among them, get names.
    """
    tree = RadixTree()
    for key, value in entries:
        tree.insert(key, value)

    parent, depth, words = [-1], [0], [0]
    lowest, convs, ends = [None], [0], [NO_ENDS]
    edges = []
    todo = [(tree.root, 0, b"")]
    while todo:
        radix, above, rest = todo.pop()
        path = rest + radix.path
        whole = len(path) // TURN_BYTES * TURN_BYTES
        for at in range(0, whole, TURN_BYTES):  # a node for each turn that ends on this path
            parent.append(above)
            depth.append(depth[above] + 1)
            words.append(int.from_bytes(path[at + DIGEST_BYTES : at + TURN_BYTES], "big"))
            above = len(parent) - 1
        new = len(parent) - len(lowest)
        lowest += [None] * new
        convs += [0] * new
        ends += [NO_ENDS] * new
        if radix.value is not None:
            lowest[above], convs[above], ends[above] = radix.value
            edges += [(above, key) for key, value in (entries[0], entries[-1]) if value is radix.value]
        todo.extend((child, above, path[whole:]) for child in radix.children)

    children, leaves, saved = ([0] * len(parent) for _ in range(3))
    for at in range(len(parent) - 1, -1, -1):  # every node comes after its parent
        leaves[at] = leaves[at] or 1
        saved[at] += (convs[at] - 1) * words[at]
        above = parent[at]
        if above >= 0:
            lowest[above] = lowest[at] if lowest[above] is None else min(lowest[above], lowest[at])
            convs[above] += convs[at]
            children[above] += 1
            leaves[above] += leaves[at]
            saved[above] += saved[at]

    names: list[bytes | None] = [None] * len(parent)
    for at, key in edges:
        for name in reversed(_names(key)):
            names[at] = name
            at = parent[at]
    rows = {
        "node": names, "parent": [names[at] if at >= 0 else None for at in parent], "conv_id": lowest, "depth": depth,
        "parent_conv_id": [lowest[at] if at >= 0 else None for at in parent], "n_convs": convs, "n_children": children,
        "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": ends,
    }
    return {name: [*column, None] for name, column in rows.items()} | {
        "first_key": [None] * len(parent) + [entries[0][0]], "last_key": [None] * len(parent) + [entries[-1][0]],
    }


def _grow(tree_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees from rows (key, conversation) in order. Ids of equal conversations are digested as they pass."""
    entries: list[tuple[bytes, tuple[int, int, str]]] = []
    now = first = None
    count, size, digest = 0, 0, hashlib.sha256()

    def close() -> None:
        if now is not None:
            entries.append((now, (first, count, digest.hexdigest())))

    for batch in batches:
        for key, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == now:
                count += 1
                digest.update(b",%d" % conv)
                continue
            close()
            size += len(key)
            if size > tree_bytes and entries:
                yield pa.RecordBatch.from_pydict(_tree_rows(entries), schema=_SCHEMA)
                entries.clear()
                size = len(key)
            now, first, count, digest = key, conv, 1, hashlib.sha256(b"%d" % conv)
    close()
    if entries:
        yield pa.RecordBatch.from_pydict(_tree_rows(entries), schema=_SCHEMA)


def _mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring trees count twice: rows (last key of one, first key of the next) to amounts to add.

    The turns that both keys begin with are one chain of nodes, which the next tree took for new ones. Each was counted
    as a child once too often, and its words were taken off as those of the one conversation that pays for them.
    If the last key is such a node it has children after all, and is no leaf.
    """
    for batch in batches:
        out: dict[str, list] = {name: [] for name in ("node", *_COUNTS)}
        for last, first in zip(*(column.to_pylist() for column in batch.columns)):
            turns = shared_bytes(last, first) // TURN_BYTES
            names = _names(first[: turns * TURN_BYTES])
            words = 0
            for depth in range(turns, -1, -1):
                if depth:
                    at = depth * TURN_BYTES
                    words += int.from_bytes(first[at - 4 : at], "big")
                out["node"].append(names[depth])
                out["n_convs"].append(0)
                out["n_children"].append(-1 if depth < turns else 0)
                out["n_leaves"].append(-1 if len(last) == turns * TURN_BYTES else 0)
                out["saved_tokens"].append(words)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([_SCHEMA.field(name) for name in out]))


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn in hexadecimal: equal for equal roles and texts, null being empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.concat(F.substring(digest, 1, 2 * DIGEST_BYTES), F.lpad(F.hex(words), 8, "0"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """The prefix tree of conversations, one row per node.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; ``conversations`` may name further ``conv_id``
    values, so that conversations without a turn count too. Turns follow each other in the order of ``turn``, null first; those
    that tie, in the order of their ids. Null roles and texts are empty, repeated rows are turns of their own, and rows
    without ``conv_id`` take no part. A conversation must fit into a row, at ``TURN_BYTES`` bytes a turn.

    A node is a sequence of turns with which some conversation starts, from the empty one at ``depth`` 0 on. Its columns:
    ``conv_id`` (the smallest such conversation, which with the depth names the node), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included), ``saved_tokens`` (words of the
    last turn times conversations but one, over its subtree) and ``ends_sha256`` (digest of the comma-joined ascending ids of
    the conversations that end here). Without conversations there are no nodes.
    """
    conv = F.col("conv_id").cast("bigint").alias("conv_id")
    held = turns.select(conv, F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id")).alias("entry"))
    if conversations is not None:
        held = held.unionByName(conversations.select(conv), allowMissingColumns=True)
    ids = F.sort_array(F.collect_list("entry"))["id"]
    keys = held.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key"))

    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(keys, "conversation_trie").repartitionByRange(tasks, "key").sortWithinPartitions("key", "conv_id")
    rows = stored(ordered.select("key", "conv_id").mapInArrow(partial(_grow, tree_bytes), _DDL), "conversation_trie")

    edges = rows.where("first_key IS NOT NULL")  # one row per tree, so that this window is small whatever the corpus
    before = F.lag("last_key").over(Window.orderBy("first_key")).alias("before")
    borders = edges.select(before, "first_key").where("before IS NOT NULL")
    mended = borders.mapInArrow(_mend, "node binary, " + ", ".join(f"{name} bigint" for name in _COUNTS))
    shared = stored(
        rows.where("node IS NOT NULL")
        .unionByName(mended, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.min(name).alias(name) for name in ("parent", "conv_id", "depth")),
            *(F.sum(name).alias(name) for name in _COUNTS),
            F.coalesce(F.min(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
        ),
        "conversation_trie",
    )
    # The parent of these nodes may begin in another tree, and there have a smaller conversation.
    own = rows.where("node IS NULL AND first_key IS NULL")
    below = own.where("parent IS NOT NULL").unionByName(shared, allowMissingColumns=True).drop("parent_conv_id")
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = own.where("parent IS NULL").unionByName(below.join(parents, "parent", "left"))
    return nodes.select("conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256")
