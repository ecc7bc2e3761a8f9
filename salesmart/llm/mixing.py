"""Mixing sources to target weights, as shards of fixed-length blocks.

Each source's texts are laid end to end, in hashed order, and cut into blocks of
``block_words`` words. Every output shard draws how many blocks it takes from each source,
numbers its draws within the source, and a pseudorandom permutation of the source's block
numbers says which block each draw gets. So a source is gone through once before any of its
blocks repeats, no shard depends on another, and the same seed gives the same mix.

The draw is multinomial and stratified: whole expected counts are given out, and evenly spaced
points with one random shift draw the rest, so that every shard has each source within one
block of its expected count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.columns import bind
from salesmart.llm.fingerprints import mix

#: A word with the white space after it, and before it where a text begins.
SPACED_WORD = r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
WEIGHTS = (1, 2, 3)
#: Texts of a source that are laid end to end by one task.
STRETCH_TEXTS = 20_000
#: Sources up to this many are broadcast; more are joined by shuffle.
BROADCAST_SOURCES = 50_000


def count_words(text: Column) -> Column:
    """Runs without white space in the whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """``(source, source_size, target)``: words wanted of each source of ``sizes(source, size)``.

    Sources in the order of their names, null last, weigh ``weights`` in turn and share the
    total size. A target stops at ``max_repeats`` times its source's size; what is over is
    shared by weight among the others, until none is above. That end state is found at
    once: with sources sorted by how soon they reach their limit, a source is limited
    exactly if the rate left after all before it exceeds its own.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    weighted = totals.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)).cast("double"))
    limit = max_repeats * F.col("source_size")
    soonest = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rates = (
        weighted.withColumn("before", F.coalesce(F.sum(limit).over(before), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("rate", (F.sum("source_size").over(everything) - F.col("before")) / F.col("weight_left"))
        .withColumn("limited", limit <= F.col("rate") * F.col("weight"))
        # Past the first source without a limit, the rate only falls.
        .withColumn("last_rate", F.max(F.when(~F.col("limited"), F.col("rate"))).over(everything))
    )
    return rates.select(
        "source",
        "source_size",
        F.when(F.col("limited"), limit).otherwise(F.col("last_rate") * F.col("weight")).cast("double").alias("target"),
    )


def _permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. size - 1`` per ``key``, by four mixing rounds.

    The rounds permute the next power of four; a result outside the range goes through them
    again, which ends because ``index`` itself lies on the same cycle.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2) + 1)).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = value[todo] >> half[todo], value[todo] & mask[todo]
        for step in range(4):
            left, right = right, left ^ (mix(right * np.uint64(4) + np.uint64(step) + key[todo]) & mask[todo])
        value[todo] = left << half[todo] | right
        todo = value >= size.astype(np.uint64)
    return value.astype(np.int64)


def _pieces(docs: DataFrame, targets: DataFrame, block_words: int, with_text: bool) -> DataFrame:
    """Each text's words as pieces of its source's blocks: ``(number, block, first, words, ...)``."""
    total = docs.count()
    stretches = total // STRETCH_TEXTS + 1
    placed = docs.withColumn("order", F.xxhash64("doc", "size", "mark")).withColumn("stretch", F.pmod("order", F.lit(stretches)))
    sums = placed.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size"))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("source").alias("of_source"),
        F.col("stretch").alias("of_stretch"),
        F.coalesce(F.sum("stretch_size").over(earlier), F.lit(0)).alias("offset"),
    )
    numbered = targets.select(F.col("source").alias("of_source"), "number")
    starts = offsets.join(numbered, offsets["of_source"].eqNullSafe(numbered["of_source"])).select(
        offsets["of_source"], "of_stretch", "offset", "number"
    )
    within = Window.partitionBy("source", "stretch").orderBy("order", "doc", "mark").rowsBetween(Window.unboundedPreceding, -1)
    laid = (
        placed.withColumn("begin", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("stretch") == F.col("of_stretch")))
        .withColumn("begin", F.col("begin") + F.col("offset"))
        .filter("size > 0")
    )
    size, begin = F.lit(block_words), F.col("begin")
    blocks = F.sequence(F.floor(begin / size), F.floor((begin + F.col("size") - 1) / size))

    def piece(block: Column, words: Column | None) -> Column:
        first = F.greatest(block * size - begin, F.lit(0))
        count = F.least((block + 1) * size - begin, F.col("size")) - first
        fields = [block.alias("block"), first.alias("first"), count.alias("words")]
        if words is not None:
            fields.append(F.array_join(F.slice(words, (first + 1).cast("int"), count.cast("int")), "").alias("text"))
        return F.struct(*fields)

    # Texts are cut here, so that each piece travels with its own words only.
    words = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
    pieces = bind(words, lambda w: F.transform(blocks, lambda b: piece(b, w))) if with_text else F.transform(blocks, lambda b: piece(b, None))
    return laid.select("doc", "source", "number", F.explode(pieces).alias("piece")).select("doc", "source", "number", "piece.*")


def _shard_draws(plan: list[tuple[int, float]], shard_blocks: int, total: int, seed: int):
    """``(shard, number, draws)``: how many blocks each shard takes from each source."""
    numbers = np.array([x[0] for x in plan], np.int64)
    shares = np.array([x[1] for x in plan]) / max(sum(x[1] for x in plan), 1e-300)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                expected = shares * min(shard_blocks, total - shard * shard_blocks)
                draws = np.floor(expected + 1e-9).astype(np.int64)
                left = np.cumsum(np.maximum(expected - draws, 0))
                points = np.arange(round(left[-1])) + np.random.default_rng([seed, shard]).random()
                np.add.at(draws, np.searchsorted(left[:-1], points, "right"), 1)
                taken = draws > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(taken.sum(), shard)), pa.array(numbers[taken]), pa.array(draws[taken])],
                    ["shard", "number", "draws"],
                )

    return run


def _slots(max_repeats: int, seed: int):
    """Every draw of a shard with the block it gets; draws past the last allowed repeat get none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in ("shard", "number", "draws", "earlier", "blocks")}
            draws = columns.pop("draws")
            within = np.arange(draws.sum()) - np.repeat(np.cumsum(draws) - draws, draws)
            shard, number, earlier, blocks = (np.repeat(x, draws) for x in columns.values())
            turn, index = np.divmod(earlier + within, blocks)
            allowed = turn < max_repeats
            shard, number, index, turn, blocks = (x[allowed] for x in (shard, number, index, turn, blocks))
            key = mix((number * 1_000_003 + turn * 7919 + seed).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), pa.array(number), pa.array(_permuted(index, blocks, key))], ["shard", "number", "block"]
            )

    return run


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = 3,
    block_words: int = 128,
    shard_blocks: int = 8192,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    with_text: bool = True,
) -> DataFrame:
    """Draw a mix of as many words as ``docs`` has, with each source near its target.

    See ``source_targets`` for the targets. Returns the mix as pieces of text, one row per
    text in each drawn block: ``shard``, ``block`` and ``source`` say where it stands,
    ``first`` and ``words`` which words of ``id_col`` it holds, and ``text`` is this part of
    the text as it was, with the white space up to the next word (left out unless
    ``with_text``): the pieces of a text, put together in order, give all of it. No block, so
    no text, is used more than ``max_repeats`` times.

    Words are runs without white space. Null and empty texts have none and never appear. A
    null source is a source like others. Repeated rows are texts of their own. Other columns
    are ignored. An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    # A hash of the text tells rows with one id apart, so texts move only if they are asked for.
    sized = docs.select(
        F.col(id_col).alias("doc"),
        F.col(source_col).alias("source"),
        count_words(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(text_col)).alias("mark"),
        *([F.col(text_col).alias("text")] if with_text else []),
    )
    number = Window.orderBy(F.col("source").asc_nulls_last())
    blocks = F.ceil(F.col("source_size") / F.lit(block_words))
    targets = (
        source_targets(sized, weights, max_repeats)
        .filter("source_size > 0")
        .withColumn("number", F.row_number().over(number).cast("long"))
        .withColumn("blocks", blocks.cast("long"))
        # A short last block counts as a whole draw.
        .withColumn("wanted", F.col("target") * F.col("blocks") / F.col("source_size"))
        .checkpoint()
    )
    # One number per source: the mixing plan itself, which every shard needs as a whole.
    plan = [tuple(row) for row in targets.select("number", "wanted").orderBy("number").collect()]
    total = round(sum(x[1] for x in plan))
    shards = -(-total // shard_blocks)
    drawn = spark.range(shards).mapInArrow(_shard_draws(plan, shard_blocks, total, seed), "shard long, number long, draws long")
    earlier = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    slots = (
        drawn.withColumn("earlier", F.coalesce(F.sum("draws").over(earlier), F.lit(0)))
        .join(F.broadcast(targets.select("number", "blocks")) if len(plan) <= BROADCAST_SOURCES else targets.select("number", "blocks"), "number")
        .select("shard", "number", "draws", "earlier", "blocks")
        .mapInArrow(_slots(max_repeats, seed), "shard long, number long, block long")
    )
    columns = ["shard", "block", "source", F.col("doc").alias(id_col), "first", "words", *(["text"] if with_text else [])]
    return slots.join(_pieces(sized, targets, block_words, with_text), ["number", "block"]).select(*columns)


def mixed_shares(docs: DataFrame, **options) -> DataFrame:
    """How much of each document a mix takes: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``."""
    taken = mix_sources(docs, with_text=False, **options).groupBy(F.col("doc_id").alias("of_doc")).agg(F.sum("words").alias("taken"))
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    asked = {name: options[name] for name in ("weights", "max_repeats") if name in options}
    targets = source_targets(sized, **asked).withColumnRenamed("source", "of_source").checkpoint()
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    return (
        sized.join(targets, sized["source"].eqNullSafe(F.col("of_source")))
        .join(taken, sized["doc_id"] == F.col("of_doc"), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
    )
