"""The trie of conversation beginnings: which turns conversations share, and what sharing saves.

A turn is a fixed-width id of 16 bytes, big-endian: a digest of its role and text, then its
number of words. A conversation's key is the ids of its turns in a row, and a trie over keys has
a node wherever a conversation can be cut between two turns.

Conversations with the same turns are first merged into one key. Keys are dealt to tasks by
range and in order, and each task builds adaptive radix trees over blocks of them, so a first
turn that a third of all conversations share is no obstacle: its subtree spans many blocks.
Only the nodes on a block's first and last key can go on in another block. All figures of a
node are sums or minima over blocks, once a node is counted as new only in the first block that
has it, so those few are added up at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import md5, sha256
from itertools import accumulate, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.radix_tree import RadixTree
from salesmart.operators.keys import Keyed
from salesmart.operators.lookups import sized_broadcast
from salesmart.session import checkpoint_dir

TURN_BYTES = 16
#: Keys in one radix tree.
BLOCK_KEYS = 20_000
#: Conversation ids are joined into texts by ranges of this many before they are hashed.
ID_RANGE = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"

PARTIAL = T.StructType(
    [
        *[T.StructField(x, T.LongType()) for x in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
        *[T.StructField("ends_sha256", T.StringType()), T.StructField("node", T.BinaryType()), T.StructField("parent", T.BinaryType())],
    ]
)
ARROW_TYPES = [*[pa.int64()] * 7, pa.string(), *[pa.binary()] * 2]


def turn_id(turn: Column) -> Column:
    """The id of a ``role`` and ``text`` as 32 hexadecimal digits; nulls count as empty."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two keys begin with alike."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * TURN_BYTES] == b[: middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass
class Ends:
    """The conversations with one key."""

    least: int
    count: int
    digest: str


@dataclass
class Node:
    """A node of the trie with its figures over one block."""

    depth: int
    words: int
    first: bool
    """Whether it lies on the block's first key."""
    ends: str | None = None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    below: list[tuple] = field(default_factory=list)

    def count(self, conversations: int, least: int) -> None:
        self.n_convs += conversations
        self.conv_id = least if self.conv_id is None else min(self.conv_id, least)


def edge_names(key: bytes) -> list[bytes]:
    """For each depth, a digest that names the node there in every block."""
    digest, names = md5(), [md5().digest()]
    for at in range(0, len(key), TURN_BYTES):
        digest.update(key[at : at + TURN_BYTES])
        names.append(digest.digest())
    return names


def block_nodes(block: list[tuple[bytes, Ends]], previous: bytes | None) -> Iterator[tuple]:
    """The nodes over the keys of one block, as rows of ``PARTIAL``; ``previous`` is the key before them, if any.

    ``node`` and ``parent`` name nodes that other blocks may have too. A node below one that
    is complete has the parent's conversation instead.
    """
    tree = RadixTree()
    for key, ends in block:
        tree.insert(key, ends)
    known = -1 if previous is None else shared_turns(previous, block[0][0])
    extends = previous is not None and known * TURN_BYTES == len(previous)
    first_names, last_names = edge_names(block[0][0]), edge_names(block[-1][0])
    path, opened, ended = bytearray(), [Node(0, 0, True)], 0

    def name(node: Node) -> bytes | None:
        """What an unfinished node is called: it lies on the last key, or is known from the block before."""
        if ended == tree.size:
            return last_names[node.depth]
        return first_names[node.depth] if node.first and node.depth <= known else None

    def close(node: Node) -> tuple:
        """Add up a node whose subtree is through, and pass on the rows below it."""
        new = not (node.first and node.depth <= known)
        node.saved += (node.n_convs - new) * node.words
        node.n_leaves += not node.below
        node.n_leaves -= extends and node.first and node.depth == known
        own = name(node)
        for row, called in node.below:
            yield (*row[:2], None if own else node.conv_id, *row[2:], called, own)
        row = (node.conv_id, node.depth, node.n_convs, node.n_children, node.n_leaves, node.saved, node.ends)
        if opened:
            above = opened[-1]
            above.count(node.n_convs, node.conv_id)
            above.n_children += new
            above.n_leaves += node.n_leaves
            above.saved += node.saved
            above.below.append((row, own))
        else:
            yield (*row[:2], None, *row[2:], own, None)

    for found, entered in tree.walk():
        if entered:
            path += found.label
            for depth in range(len(opened), len(path) // TURN_BYTES + 1):
                words = int.from_bytes(path[depth * TURN_BYTES - 4 : depth * TURN_BYTES], "big")
                opened.append(Node(depth, words, not ended))
            if found.value is not None:
                ended += 1
                opened[-1].ends = found.value.digest
                opened[-1].count(found.value.count, found.value.least)
        else:
            del path[len(path) - len(found.label) :]
            while len(opened) > len(path) // TURN_BYTES + 1:
                yield from close(opened.pop())
    yield from close(opened.pop())


def _merged_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, Ends]]:
    """Each key with all its conversations, from rows that are in order of key and ids."""
    key = ends = digest = None
    for batch in batches:
        for row in batch.to_pylist():
            if ends and row["key"] == key:
                digest.update(b"," + row["ids"].encode())
                ends = Ends(min(ends.least, row["least"]), ends.count + row["count"], "")
            else:
                if ends:
                    yield key, Ends(ends.least, ends.count, digest.hexdigest())
                key, ends, digest = row["key"], Ends(row["least"], row["count"], ""), sha256(row["ids"].encode())
    if ends:
        yield key, Ends(ends.least, ends.count, digest.hexdigest())


def _tries(last_keys: Callable[[], list[bytes | None]], block_keys: int) -> Callable:
    """A batch function for sorted keys; ``last_keys`` has the greatest key before each partition."""

    def rows(block: list, previous: bytes | None) -> Iterator[pa.RecordBatch]:
        nodes = block_nodes(block, previous)
        while some := list(islice(nodes, 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*some, strict=True), ARROW_TYPES, strict=True)], PARTIAL.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous, keys = last_keys()[TaskContext.get().partitionId()], _merged_ends(batches)
        while block := list(islice(keys, block_keys)):
            yield from rows(block, previous)
            previous = block[-1][0]

    return run


def _keys_in_order(conversations: DataFrame) -> DataFrame:
    """``(key, least, count, ids)`` by key, then ids: ids of up to ``ID_RANGE`` neighbours in one text."""
    turns = F.coalesce(F.transform("turns", turn_id), F.array())
    keyed = conversations.select(F.unhex(F.array_join(turns, "")).alias("key"), F.col("conv_id").cast("long").alias("id"))
    ids = F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",")
    ranges = keyed.filter("id is not null").groupBy("key", F.expr(f"id div {ID_RANGE}").alias("range"))
    merged = ranges.agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("count"), ids.alias("ids"))
    return merged.repartitionByRange("key").sortWithinPartitions("key", "range").drop("range").checkpoint()


def prefix_trie(conversations: DataFrame, block_keys: int = BLOCK_KEYS) -> DataFrame:
    """One row per distinct beginning of the ``conversations(conv_id, turns)``, the empty one included.

    ``turns`` is an array of structs with ``role`` and ``text``; null roles, texts and arrays
    count as empty. ``conv_id`` is a whole number; rows without one are left out, and a repeated
    one counts as one more conversation. No conversations give no rows. Other columns are
    ignored. A conversation is expected to fit in one row, where a turn takes 16 bytes.

    Returns ``conv_id`` (the smallest of the conversations that begin so), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree), ``saved_tokens`` (words that need not be stored or computed again when the
    subtree's shared turns are kept once) and ``ends_sha256`` (of the ids of the conversations
    that end here, ascending and joined by commas).
    """
    spark = conversations.sparkSession
    checkpoint_dir(spark)
    keys = _keys_in_order(conversations)
    greatest = dict(keys.groupBy(F.spark_partition_id()).agg(F.max("key")).collect())
    partitions = range(max(greatest, default=0) + 1)
    before = spark.sparkContext.broadcast([None, *accumulate((greatest.get(p) for p in partitions), lambda a, b: a if b is None else b)])
    partial = keys.mapInArrow(_tries(lambda: before.value, block_keys), PARTIAL).checkpoint()

    sums = [F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = partial.filter("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent").alias("parent")
    ).withColumn("parent_conv_id", F.lit(None).cast("long")).checkpoint()
    names = joined.select(F.col("node").alias("of_node"), F.col("conv_id").alias("of_conv"))
    named = sized_broadcast(Keyed(names, joined.count()))
    nodes = partial.filter("node is null").unionByName(joined)
    return nodes.join(named, nodes["parent"] == named["of_node"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "of_conv").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
