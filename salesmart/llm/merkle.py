"""A Merkle tree over a dataset, and a proof for every document.

Each source has a tree over its documents, and one more tree stands over the sources' roots.
Sixteen neighbouring nodes become one, which is the hash of their hashes, until one is left.
Whoever knows the last root can check a single document with the hashes beside its way up.

Proofs share most of their hashes, so they are made for thousands of documents at a time, as
a multiproof: a part of the leaves lists the nodes it lacks (only those that cannot be derived
from its own leaves and that no two of its documents ask for twice), fetches them once,
computes the nodes in between, and cuts the single proofs out of that. Parts hold neighbouring
leaves of one large source or of several small ones, so a source of any size is spread evenly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import Keyed, with_dense_ids
from salesmart.operators.lookups import sized_broadcast
from salesmart.session import checkpoint_dir

FAN = 16
#: Levels of a tree that one task builds, from ``FAN ** LEVELS`` nodes.
LEVELS = 3
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")

NODES = "tree long, size long, level int, position long, hash binary"
NODE_TYPES = pa.schema([("tree", pa.int64()), ("size", pa.int64()), ("level", pa.int32()), ("position", pa.int64()), ("hash", pa.binary())])
PROVEN = (
    "doc {id}, leaf string, subroot string, root string, proof array<string>, proof_sha256 string, folded_root string, verified boolean"
)
NAMES = ["doc", "leaf", "subroot", "root", "proof", "proof_sha256", "folded_root", "verified"]


def leaf_hash(*values: Column) -> Column:
    """The hash of one row: every value after its length in bytes and a colon, ``-`` for null."""
    texts = [value.cast("string") for value in values]
    named = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*named), 256)


def joined_hash(hashes: Iterable[str]) -> str:
    return sha256("".join(hashes).encode()).hexdigest()


def _nodes_at(level: int, leaves: int) -> int:
    return -(-leaves // FAN**level)


def missing_nodes(first: int, last: int, leaves: int) -> Iterator[tuple[int, int]]:
    """``(level, position)`` of the nodes that the root needs besides the leaves ``first .. last``."""
    level = 0
    while (count := _nodes_at(level, leaves)) > 1:
        yield from ((level, i) for i in range(first // FAN * FAN, first))
        yield from ((level, i) for i in range(last + 1, min((last // FAN + 1) * FAN, count)))
        first, last, level = first // FAN, last // FAN, level + 1


def climb(hashes: list[str], first: int, leaves: int, fetched: dict, most: int = 99) -> list[tuple[int, list[str]]]:
    """The nodes over neighbouring leaves, level by level: the first one's position, and their hashes.

    ``fetched[level, position]`` completes each level to whole groups of siblings. The last
    level is the root alone, or what stands ``most`` levels above the leaves.
    """
    found = []
    while len(found) < most and (count := _nodes_at(len(found), leaves)) > 1:
        end = first + len(hashes)
        low, high = first // FAN * FAN, min(-(-end // FAN) * FAN, count)
        beside = lambda a, b: [fetched[len(found), i] for i in range(a, b)]
        hashes = beside(low, first) + hashes + beside(end, high)
        found.append((low, hashes))
        hashes, first = [joined_hash(hashes[i : i + FAN]) for i in range(0, len(hashes), FAN)], low // FAN
    return [*found, (first, hashes)]


def siblings(levels: list[tuple[int, list[str]]]) -> list[list[tuple[str, str]]]:
    """For each node of the lowest level, the hashes before and after it in its group, and so on up to the root."""
    above_first, above = levels[-1][0], [[]]
    for low, hashes in reversed(levels[:-1]):
        paths = []
        for start in range(0, len(hashes), FAN):
            group = hashes[start : start + FAN]
            text, up = "".join(group), above[(low + start) // FAN - above_first]
            size = len(group[0])
            paths += [[(text[: i * size], text[(i + 1) * size :]), *up] for i in range(len(group))]
        above_first, above = low, paths
    return above


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and the hashes beside its way up."""
    for before, after in path:
        leaf = joined_hash((before, leaf, after))
    return leaf


def _by_tree(table: pa.Table) -> Iterator[tuple[int, list[dict]]]:
    rows = table.sort_by([("tree", "ascending"), ("position", "ascending")]).to_pylist()
    return ((tree, list(own)) for tree, own in groupby(rows, lambda row: row["tree"]))


def _nodes_above(table: pa.Table, part_levels: int) -> pa.Table:
    """The nodes up to ``part_levels`` above one part of a level; a node that is its tree's root stays as it is."""
    found = []
    for tree, rows in _by_tree(table):
        base, size = rows[0]["level"], rows[0]["size"]
        levels = climb([row["hash"].hex() for row in rows], rows[0]["position"], _nodes_at(base, size), {}, part_levels)
        for level, (first, hashes) in enumerate(levels):
            if level or len(levels) == 1:
                found += [{"tree": tree, "size": size, "level": base + level, "position": first + i, "hash": bytes.fromhex(x)} for i, x in enumerate(hashes)]
    return pa.Table.from_pylist(found, NODE_TYPES)


def _levels_above(nodes: DataFrame, base: int, most: int, part_levels: int) -> DataFrame:
    """All nodes above those of level ``base``, of which a tree has at most ``most``."""
    found = []
    while not found or most > 1:
        parts = nodes.groupBy("tree", F.expr(f"position div {FAN**part_levels}"))
        found.append(parts.applyInArrow(lambda table: _nodes_above(table, part_levels), NODES).checkpoint())
        base, most = base + part_levels, _nodes_at(part_levels, most)
        nodes = found[-1].filter(F.col("level") == base)
    return reduce(DataFrame.union, found)


def _is_root() -> Column:
    return F.col("size") <= F.pow(F.lit(float(FAN)), F.col("level"))


def _requests(part_levels: int) -> Callable:
    """The nodes that each part lacks: beside its block of a large tree, and beside its trees' roots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                owner, block = part["owner"], part["block"]
                own = missing_nodes(block, block, _nodes_at(part_levels, part["size"])) if owner else ()
                wanted = [(owner, level + part_levels, i) for level, i in own]
                wanted += [(0, *x) for x in missing_nodes(part["first_tree"] - 1, part["last_tree"] - 1, part["trees"])]
                if wanted:
                    tree, level, position = map(list, zip(*wanted, strict=True))
                    columns = [[owner] * len(wanted), [block] * len(wanted), tree, pa.array(level, pa.int32()), position]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["owner", "block", "of_tree", "of_level", "of_position"])

    return run


def _prove(leaves: pa.Table, fetched: pa.Table, trees: int) -> pa.Table:
    """The proofs of one part, and the root that follows from what was received."""
    known = defaultdict(dict)
    for node in fetched.to_pylist():
        known[node["of_tree"]][node["of_level"], node["of_position"]] = node["hash"].hex()
    own = list(_by_tree(leaves))
    ways = [climb([row["hash"].hex() for row in rows], rows[0]["position"], rows[0]["size"], known[tree]) for tree, rows in own]
    subroots = [levels[-1][1][0] for levels in ways]
    top = climb(subroots, own[0][0] - 1, trees, known[0])
    root, offset = top[-1][1][0], own[0][0] - 1 - top[0][0]
    top_paths = siblings(top)[offset:]
    found = []
    for (_, rows), levels, subroot, rest in zip(own, ways, subroots, top_paths, strict=False):
        skipped = rows[0]["position"] - levels[0][0]
        for row, path in zip(rows, siblings(levels)[skipped:], strict=False):
            path, leaf = path + rest, row["hash"].hex()
            folded = fold(row["received"].hex() if row["received"] else leaf, path)
            proof = [text for step in path for text in step]
            found.append((row["doc"], leaf, subroot, root, proof, joined_hash(proof), folded, folded == root))
    columns = [leaves["doc"].type, *[pa.string()] * 3, pa.list_(pa.string()), *[pa.string()] * 2, pa.bool_()]
    return pa.table([pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), columns, strict=True)], NAMES)


def _placed(leaves: DataFrame, part: int) -> tuple[DataFrame, Keyed]:
    """Leaves with their place in their source's tree and their part; and the trees, numbered from 1.

    A part is a block of a large tree, or neighbouring trees that are smaller than a block.
    """
    rows = with_dense_ids(leaves, ["source", "doc", "hash"], "number").df
    sources = rows.groupBy("source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = with_dense_ids(sources, ["source"], "tree")
    side = sized_broadcast(trees).withColumnRenamed("source", "of_source")
    placed = rows.join(side, rows["source"].eqNullSafe(side["of_source"])).withColumn("position", F.col("number") - F.col("first"))
    return placed.select("doc", "hash", "received", "tree", "size", F.lit(0).alias("level"), "position", *_part("position", part)), trees


def _part(position: str, part: int) -> list[Column]:
    large = F.col("size") > part
    block = F.when(large, F.expr(f"{position} div {part}")).otherwise(F.expr(f"first div {part}"))
    return [F.when(large, F.col("tree")).otherwise(F.lit(0)).cast("long").alias("owner"), block.alias("block")]


def prove_documents(docs: DataFrame, columns: tuple[str, ...] = DOCUMENT, received: Column | None = None, part_levels: int = LEVELS) -> DataFrame:
    """Prove every row of ``docs`` against the root of the whole dataset.

    ``columns`` are hashed, the first two being the document's id and its source. Leaves stand
    by source, then id, nulls first. ``received`` is the ``leaf_hash`` of a copy to be checked,
    computed from the same row; without it, rows are checked as they are. Each task proves about
    ``16 ** part_levels`` documents together.

    Returns one row per input row, in no order: the id, ``leaf``, ``subroot`` (of its source),
    ``root``, ``proof`` (for each level the joined hashes before and after it, lowest first),
    ``proof_sha256``, ``folded_root`` (which follows from the copy and the proof) and
    ``verified`` (whether that is the root). Nulls are values of their own; repeated rows are
    leaves of their own, in any order; other columns are ignored; no rows give no rows.
    """
    spark, part = docs.sparkSession, FAN**part_levels
    checkpoint_dir(spark)
    id_col, source = columns[:2]
    leaf = leaf_hash(*(F.col(x) for x in columns))
    copy = leaf if received is None else received
    hashed = docs.select(F.col(id_col).alias("doc"), F.col(source).alias("source"), leaf.alias("hash"), copy.alias("received"))
    changed = F.when(F.col("received") != F.col("hash"), F.unhex("received"))
    leaves, trees = _placed(hashed.select("doc", "source", F.unhex("hash").alias("hash"), changed.alias("received")).checkpoint(), part)
    if not trees.rows:
        return spark.createDataFrame([], PROVEN.format(id=docs.schema[id_col].dataType.simpleString())).withColumnRenamed("doc", id_col)

    # The trees of the sources: first within each part of the leaves, then above the parts.
    tops = leaves.groupBy("owner", "block").applyInArrow(lambda table: _nodes_above(table, part_levels), NODES)
    tops = tops.filter(_is_root() | (F.col("level") == part_levels)).checkpoint()
    largest = trees.df.agg(F.max("size")).first()[0]
    nodes = tops.filter(~_is_root())
    if largest > part:
        nodes = nodes.union(_levels_above(nodes, part_levels, _nodes_at(part_levels, largest), part_levels))
    # The tree over the sources.
    subroots = tops.union(nodes).filter(_is_root()).select(
        F.lit(0).cast("long").alias("tree"), F.lit(trees.rows).cast("long").alias("size"), F.lit(0).alias("level"), (F.col("tree") - 1).alias("position"), "hash"
    )
    nodes = nodes.union(subroots).union(_levels_above(subroots, 0, trees.rows, part_levels).filter("level > 0"))

    blocks = F.explode(F.when(F.col("size") > part, F.sequence(F.lit(0), F.expr(f"(size - 1) div {part}"))).otherwise(F.array(F.lit(0).cast("long"))))
    parts = (
        trees.df.withColumn("own_block", blocks)
        .select("tree", "size", "first", *_part(f"(own_block * {part})", part))
        .groupBy("owner", "block")
        .agg(F.max("size").alias("size"), F.min("tree").alias("first_tree"), F.max("tree").alias("last_tree"))
        .withColumn("trees", F.lit(trees.rows))
    )
    wanted = parts.mapInArrow(_requests(part_levels), "owner long, block long, of_tree long, of_level int, of_position long")
    same = (F.col("tree") == F.col("of_tree")) & (F.col("level") == F.col("of_level")) & (F.col("position") == F.col("of_position"))
    fetched = wanted.join(nodes, same).select(*wanted.columns, "hash")
    count = trees.rows
    proven = leaves.groupBy("owner", "block").cogroup(fetched.groupBy("owner", "block"))
    schema = PROVEN.format(id=docs.schema[id_col].dataType.simpleString())
    return proven.applyInArrow(lambda own, beside: _prove(own, beside, count), schema).withColumnRenamed("doc", id_col)
