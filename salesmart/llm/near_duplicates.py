"""Near-duplicate texts by a chosen-path set similarity join.

A text is the set of its word shingles. Independent trees branch the texts by minwise
tokens: two sets of similarity s choose the same token with probability s, so similar texts
tend to walk down together while others part at once. Once a node is small its texts are
compared exhaustively, on their full sets. With ``TREES`` trees a pair at the threshold of
0.8 is missed by all of them once in 400,000 times.

Large nodes branch again by two further tokens each, so that similar pairs survive a level
almost surely. What is still large then is a crowd of near copies, which no token can
tell apart: it is dealt into blocks, and the members closest to the crowd's centre join
every block, which keeps its blocks connected. Members that this leaves outside the crowd's
main group are then compared with the whole crowd, block by block, so that no link is lost.

Equal sets are merged before the search, and sketches of one byte per minwise hash keep
dissimilar texts of a node from being sent to the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.components import connected_components
from salesmart.llm.fingerprints import SPACED_FOLDED, RunHasher, Words, mix, split_words, text_slices
from salesmart.llm.repeats import packed, unpacked

TREES = 8
LEVELS = 3
BRANCHES = 2
HASHES = 64
#: Minwise tokens of one tree: its root's, then those of each further level. No two trees share any.
TREE_TOKENS = 1 + (LEVELS - 1) * BRANCHES
#: Most texts that are compared exhaustively, and members of a crowd's centre added to each of its blocks.
LEAF, CENTRE = 512, 16
SAMPLE = 64
#: A sketch may say this much less than the threshold before a pair is dismissed (five standard errors).
SLACK = 0.25

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, fingerprint)`` of the distinct shingles of each text, in order of rows."""
    at, runs = words.windows(size)
    rows = words.rows[at]
    counts = np.diff(words.firsts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = words.firsts[short]
        whole = mix(RunHasher(words.hashes)(first, first + counts[short]) + counts[short].astype(np.uint64))
        rows, runs = np.concatenate((rows, short)), np.concatenate((runs, whole))
    order = np.lexsort((runs, rows))
    rows, runs = rows[order], runs[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (runs[1:] != runs[:-1])
    return rows[new], runs[new]


def _sketches(size: int):
    """``(doc, n_shingles, set_key, tokens, sketch)`` of every text."""
    wanted = TREES * TREE_TOKENS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                count = len(offsets) - 1
                rows, runs = _shingles(split_words(data, offsets, SPACED_FOLDED), size)
                sizes = np.bincount(rows, minlength=count)
                full = np.flatnonzero(sizes)
                starts = (np.cumsum(sizes) - sizes)[full]
                keys = np.zeros(count, np.uint64)
                least = np.zeros((count, HASHES), np.uint64)
                if len(full):
                    keys[full] = np.add.reduceat(mix(runs), starts)
                    for k, factor in enumerate(_FACTORS):
                        least[full, k] = np.minimum.reduceat(runs * factor, starts)
                sketch = (mix(least) >> np.uint64(56)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc"].slice(row, count),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(keys.view(np.int64)),
                        pa.array(list(least[:, :wanted].view(np.int64)), pa.list_(pa.int64())),
                        pa.array([x.tobytes() for x in sketch], pa.binary()),
                    ],
                    ["doc", "n_shingles", "set_key", "tokens", "sketch"],
                )

    return run


def _groups(count: int, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each of ``count`` items the smallest item that ``pairs`` connect it to."""
    label = np.arange(count)
    if not len(pairs[0]):
        return label
    while True:
        least = label.copy()
        np.minimum.at(least, pairs[0], label[pairs[1]])
        np.minimum.at(least, pairs[1], label[pairs[0]])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _alike(threshold: float):
    """Lists of the texts of a node whose sketches connect them."""
    least = max(1, int((threshold - SLACK) * HASHES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            members = batch["members"]
            sizes = members.value_lengths().to_numpy()
            flat = members.flatten()
            docs = flat.field("doc")
            sketches = np.frombuffer(b"".join(flat.field("sketch").to_pylist()), np.uint8).reshape(-1, HASHES)
            starts = np.cumsum(sizes) - sizes
            two = starts[sizes == 2]
            two = two[(sketches[two] == sketches[two + 1]).sum(1) >= least]
            found += np.stack((two, two + 1), 1).tolist()
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                own = sketches[start : start + size]
                first, second = [], []
                for i in range(size - 1):
                    near = np.flatnonzero((own[i + 1 :] == own[i]).sum(1) >= least) + i + 1
                    first.append(np.full(len(near), i))
                    second.append(near)
                label = _groups(size, (np.concatenate(first), np.concatenate(second)))
                order = np.argsort(label, kind="stable")
                for group in np.split(order, np.flatnonzero(np.diff(label[order])) + 1):
                    if len(group) > 1:
                        found.append((group + start).tolist())
            lengths = np.array([len(x) for x in found], np.int64)
            places = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            taken = docs.take(pa.array(np.array([i for x in found for i in x], np.int64)))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(places), taken)], ["docs"])

    return run


def _linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets with at least ``percent`` similarity, from counts of shared members."""
    count = len(sets)
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(count), sizes)
    _, member, places = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = places[member] > 1
    owners, member = owners[shared], np.unique(member[shared], return_inverse=True)[1]
    common = np.zeros((count, count), np.float32)
    order = np.argsort(member, kind="stable")
    owners, member = owners[order], member[order]
    width = 4096
    for low in range(0, int(member[-1]) + 1 if len(member) else 0, width):
        a, b = np.searchsorted(member, (low, low + width))
        part = np.zeros((count, width), np.float32)
        part[owners[a:b], member[a:b] - low] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return np.nonzero(np.triu((100 * common >= percent * union) & (union > 0), 1))


def _links(percent: int, size: int):
    """Links that connect all texts of a list whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                members = next(unpacked([pa.RecordBatch.from_struct_array(batch["members"].slice(i, 1).flatten())]))
                docs, sets = members["doc"], []
                for _, data, offsets in text_slices(members["text"]):
                    rows, runs = _shingles(split_words(data, offsets, SPACED_FOLDED), size)
                    sets += np.split(runs, np.searchsorted(rows, np.arange(1, len(offsets) - 1)))
                label = _groups(len(sets), _linked(sets, percent))
                moved = np.flatnonzero(label != np.arange(len(label)))
                yield pa.RecordBatch.from_arrays([docs.take(pa.array(moved)), docs.take(pa.array(label[moved]))], ["a", "b"])

    return run


def _centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent sketch value at each place, for a sample of each node."""
    for batch in batches:
        centres = []
        for sample in batch["sample"].to_pylist():
            values = np.frombuffer(b"".join(sample), np.uint8).reshape(-1, HASHES)
            centres.append(bytes(np.bincount(column, minlength=256).argmax() for column in values.T))
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(centres, pa.binary())], ["node", "centre"])


def _closeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, centre = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("sketch", "centre"))
        close = pa.array((own == centre).sum(1).astype(np.int64))
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("node", "doc", "sketch", "texts")), close], ["node", "doc", "sketch", "texts", "close"])


def _blocks(crowds: DataFrame) -> DataFrame:
    """Deal crowded nodes into blocks, each with the node's most central texts.

    A crowd meets again in most trees, so each text is dealt only in the largest node it is in.
    """
    home = crowds.groupBy(F.col("doc").alias("of")).agg(F.max(F.struct("texts", "node"))["node"].alias("home"))
    crowds = crowds.join(home, (crowds["doc"] == home["of"]) & (crowds["node"] == home["home"]), "left_semi")
    chosen = Window.partitionBy("node").orderBy(F.xxhash64("doc", "node"))
    sample = crowds.select("node", "doc", "sketch").withColumn("place", F.row_number().over(chosen)).filter(f"place <= {SAMPLE}")
    centres = sample.groupBy("node").agg(F.collect_list("sketch").alias("sample")).mapInArrow(_centres, "node long, centre binary")
    close = crowds.select("node", "doc", "sketch", "texts").join(centres, "node").mapInArrow(
        _closeness, T.StructType([crowds.schema[c] for c in ("node", "doc", "sketch", "texts")] + [T.StructField("close", T.LongType())])
    )
    blocks = F.ceil(F.col("texts") / F.lit(LEAF // 2))
    closest = Window.partitionBy("node").orderBy(F.desc("close"), "doc")
    central = (
        close.withColumn("place", F.row_number().over(closest))
        .filter(f"place <= {CENTRE}")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    )
    dealt = crowds.withColumn("block", F.pmod(F.xxhash64("doc", "node"), blocks))
    return dealt.select("node", "block", "doc", "sketch").union(central.select("node", "block", "doc", "sketch")).distinct().select(
        F.xxhash64("node", "block").alias("node"), "doc", "sketch"
    )


def _stray_blocks(crowds: DataFrame, groups: DataFrame) -> DataFrame:
    """Small nodes that bring each text outside its crowd's largest group together with all of the crowd."""
    placed = (
        crowds.join(groups, crowds["doc"] == groups["vertex"], "left")
        .select("node", "doc", "sketch", F.coalesce("component", "doc").alias("group"))
        .checkpoint()
    )
    sizes = placed.groupBy("node", "group").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("node").agg(F.max(F.struct("size", "group"))["group"].alias("main"))
    # The same crowd stands in many nodes; those with the same main group are settled together.
    merged = placed.join(main, "node").select(F.xxhash64("main").alias("node"), "main", "group", "doc", "sketch").distinct()
    counts = (
        merged.groupBy(F.col("node").alias("of_node"))
        .agg(F.count(F.lit(1)).alias("texts"), F.count_if(F.col("group") != F.col("main")).alias("strays"))
        .filter("strays > 0")
    )
    dealt = (
        merged.join(counts, merged["node"] == counts["of_node"])
        .withColumn("blocks", F.ceil(F.col("texts") / F.lit(LEAF // 2)))
        .withColumn("parts", F.ceil(F.col("strays") / F.lit(LEAF // 2)))
    )
    upto = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    place = F.xxhash64("doc", "node")
    everyone = dealt.select("node", F.pmod(place, "blocks").alias("block"), upto("parts").alias("part"), "doc", "sketch")
    strays = dealt.filter("group != main").select(
        "node", upto("blocks").alias("block"), F.pmod(place, "parts").alias("part"), "doc", "sketch"
    )
    return everyone.union(strays).distinct().select(F.xxhash64("node", "part", "block").alias("node"), "doc", "sketch")


def _small_nodes(sketches: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``(node, doc, sketch)`` of all nodes small enough to be compared exhaustively, and the crowds among them."""
    tokens = F.col("tokens")
    trees = F.array(
        *(
            F.struct(F.xxhash64(tokens[i], F.lit(i)).alias("node"), F.slice(tokens, i + 2, TREE_TOKENS - 1).alias("tokens"))
            for i in range(0, TREES * TREE_TOKENS, TREE_TOKENS)
        )
    )
    nodes = sketches.select(F.explode(trees).alias("tree"), "doc", "sketch").select("tree.*", "doc", "sketch")
    small = []
    for level in range(LEVELS):
        if level:
            further = F.slice("tokens", (level - 1) * BRANCHES + 1, BRANCHES)
            branches = F.transform(further, lambda x, i: F.xxhash64("node", x, i))
            nodes = large.select(F.explode(branches).alias("node"), "doc", "sketch", "tokens").checkpoint()
            if nodes.isEmpty():
                return _all(small), None
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
        sized = nodes.join(sizes, "node")
        small.append(sized.filter(F.col("texts") <= LEAF).select("node", "doc", "sketch"))
        large = sized.filter(F.col("texts") > LEAF)
    crowds = large.checkpoint()
    return _all([*small, _blocks(crowds)]), None if crowds.isEmpty() else crowds


def _all(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def _candidates(nodes: DataFrame, percent: int) -> DataFrame:
    """``(list, of)``: the texts of each node that sketches connect, as lists to be compared."""
    doc = nodes.schema["doc"].dataType
    alike = (
        nodes.groupBy("node")
        .agg(F.collect_list(F.struct("doc", "sketch")).alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(_alike(percent / 100), T.StructType([T.StructField("docs", T.ArrayType(doc))]))
        .select(F.array_sort("docs").alias("docs"))
        .distinct()
    )
    return alike.select(F.xxhash64("docs").alias("list"), F.explode("docs").alias("of"))


def _similar_pairs(lists: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all texts of a list whose full sets are similar enough."""
    doc = texts.schema["doc"].dataType
    return (
        lists.join(texts, lists["of"] == texts["doc"])
        .groupBy("list")
        .agg(F.collect_list(F.struct("doc", "text")).alias("members"))
        .select("members")
        .mapInArrow(_links(percent, shingle_words), T.StructType([T.StructField("a", doc), T.StructField("b", doc)]))
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts that are linked, directly or through others, by similar shingle sets.

    Words are runs without white space, compared without regard to the case of A-Z. A text
    with fewer than ``shingle_words`` words is one shingle. Two texts are linked if they
    share at least ``percent`` of all shingles they have together.

    Returns one row per row: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id in
    the group, itself included) and ``kept`` (whether that is the row's own). Null texts and
    texts without words have no shingles, are linked with nothing and stay. Ids should be
    unique: rows that repeat one share its links. A null id never heads a group with others.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    doc = T.StructField("doc", texts.schema["doc"].dataType)
    schema = T.StructType(
        [
            doc,
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_key", T.LongType()),
            T.StructField("tokens", T.ArrayType(T.LongType())),
            T.StructField("sketch", T.BinaryType()),
        ]
    )
    sketches = texts.mapInArrow(_sketches(shingle_words), schema).checkpoint()
    heads = (
        sketches.filter("n_shingles > 0").groupBy("set_key", "n_shingles", "tokens", "sketch").agg(F.min("doc").alias("doc"))
    )
    nodes, crowds = _small_nodes(heads.filter("doc is not null"))
    lists = _candidates(nodes, percent).checkpoint()
    wanted = lists.select("of") if crowds is None else lists.select("of").union(crowds.select("doc"))
    texts = packed(texts).join(wanted.distinct(), F.col("doc") == F.col("of"), "left_semi").checkpoint()
    groups = connected_components(_similar_pairs(lists, texts, shingle_words, percent))
    if crowds is not None:
        further = _similar_pairs(_candidates(_stray_blocks(crowds, groups), percent), texts, shingle_words, percent)
        groups = connected_components(groups.toDF("a", "b").union(further))
    headed = heads.select(F.col("set_key").alias("of_set"), F.col("n_shingles").alias("of_size"), F.col("doc").alias("head"))
    component = (
        headed.join(groups, headed["head"] == groups["vertex"], "left")
        .select("of_set", "of_size", F.coalesce("component", "head").alias("group"))
    )
    own = sketches.select("doc", "n_shingles", "set_key")
    return (
        own.join(component, (own["set_key"] == F.col("of_set")) & (own["n_shingles"] == F.col("of_size")), "left")
        .select(F.col("doc").alias(id_col), "n_shingles", F.coalesce("group", "doc").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that head their group, unchanged (see ``near_duplicates``)."""
    kept = near_duplicates(docs, id_col=id_col, **options).filter("kept").select(F.col(id_col).alias("kept_id"))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi")
