"""Finding fingerprints that occur more than once in a corpus, and telling each text which it has.

Both substring operators ask the same question in several rounds: texts emit one row for
each place where a run of text starts, and need to know which of their runs also start
anywhere else. Counting is a grouped aggregation (summed before the shuffle, so a run shared
by a third of all texts costs one row per task) and the way back is a join whose large
partitions adaptive execution can split.

A long copied passage would cost a row for every start in it. So starts are first asked
about in blocks: all starts of a block are repeated if its surroundings, from the first
start to the end of the last one's run, stand somewhere else as well. Only blocks at the
edges of copies are then looked at more closely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from zstandard import ZstdCompressor, ZstdDecompressor


def listed(column: pa.Array, row: int, count: int) -> np.ndarray:
    """All fingerprints in ``count`` rows of an array column; each holds for the whole corpus."""
    return np.unique(column.slice(row, count).flatten().to_numpy(zero_copy_only=False)).view(np.uint64)


def packed(texts: DataFrame) -> DataFrame:
    """``texts`` with the ``text`` column compressed, which halves what is moved between executors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = ZstdCompressor(level=1)
        for batch in batches:
            data = pc.fill_null(batch["text"], "").cast(pa.large_binary())
            yield _with_text(batch, pa.array([press.compress(x) for x in data.to_pylist()], pa.binary()))

    columns = [T.StructField("text", T.BinaryType()) if x.name == "text" else x for x in texts.schema]
    return texts.mapInArrow(pack, T.StructType(columns))


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of a table that may come from ``packed``, with their texts as they were."""
    press = ZstdDecompressor()
    for batch in batches:
        if pa.types.is_binary(batch["text"].type):
            texts = pa.array([press.decompress(x) for x in batch["text"].to_pylist()], pa.large_binary())
            batch = _with_text(batch, texts.cast(pa.large_string()))
        yield batch


def _with_text(batch: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
    names = batch.schema.names
    return pa.RecordBatch.from_arrays([texts if name == "text" else batch[name] for name in names], names)


def text_key(ids: Column, kind: T.DataType) -> Column:
    """A number that is never null and equal for equal ids.

    Texts that share one get each other's answers, which does no harm: an answer is a
    fingerprint that is repeated in the corpus, whatever text it is looked up in.
    """
    return F.coalesce(ids.cast("long"), F.lit(-1)) if isinstance(kind, T.IntegralType) else F.xxhash64(ids)


def repeated_runs(runs: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """``(key, runs)``: for each text, those of its fingerprints with two or more places overall.

    ``asked`` has the rows to answer if not every row of ``runs(key, run)`` needs it.
    """
    repeated = runs.groupBy("run").agg(F.count(F.lit(1)).alias("places")).filter("places > 1")
    return (
        (asked or runs)
        .join(repeated.select("run"), "run", "left_semi")
        .groupBy("key")
        .agg(F.collect_list("run").alias("runs"))
    )


def repeated_blocks(blocks: DataFrame) -> DataFrame:
    """What is repeated of ``blocks(key, core, around)``, as ``(key, runs)`` with two lists per text.

    ``core`` is the fingerprint of what all runs of a block share, ``around`` that of its
    surroundings. ``runs.throughout`` lists surroundings with two or more places overall.
    ``runs.edges`` lists cores with two or more places not all of which have a copy of their
    surroundings, so that a part of such a block may be repeated still.
    """
    # Said here, it holds for every use of the blocks, so that Spark shuffles their counts once.
    blocks = blocks.filter("core is not null and around is not null")
    classes = blocks.groupBy("core", "around").agg(F.count(F.lit(1)).alias("places"))
    cores = (
        classes.groupBy("core")
        .agg(F.sum("places").alias("all_places"), F.min("places").alias("fewest"))
        .filter("all_places > 1")
        .select(F.col("core").alias("of_core"), (F.col("fewest") == 1).alias("edge"))
    )
    marked = classes.join(cores, classes["core"] == cores["of_core"]).select(
        "of_core", F.col("around").alias("of_around"), (F.col("places") > 1).alias("copied"), "edge"
    )
    return (
        blocks.join(marked, (blocks["core"] == F.col("of_core")) & (blocks["around"] == F.col("of_around")))
        .groupBy("key")
        .agg(
            F.collect_list(F.when(F.col("copied"), F.col("around"))).alias("throughout"),
            F.collect_list(F.when(F.col("edge"), F.col("core"))).alias("edges"),
        )
        .select("key", F.struct("throughout", "edges").alias("runs"))
    )


def with_answers(texts: DataFrame, **answers: DataFrame) -> DataFrame:
    """``texts(key, ...)`` with one column per answer table ``(key, runs)``; null if none.

    Every round joins the same shuffled texts, so Spark moves them once.
    """
    for name, answer in answers.items():
        renamed = answer.select(F.col("key").alias("of_key"), F.col("runs").alias(name))
        texts = texts.join(renamed, texts["key"] == renamed["of_key"], "left").drop("of_key")
    return texts
