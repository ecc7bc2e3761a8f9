"""Removal of byte strings that occur more than once in a corpus, by prefix-free parsing.

Texts are parsed into phrases that end at triggers: positions whose rolling hash is the
smallest within ``REACH`` bytes. Triggers depend on content alone, so equal strings are
parsed alike wherever they stand, and every start of a string of ``length`` bytes is a
suffix of one phrase followed by the parse from the next trigger. Ordering all starts of a
corpus therefore splits into ordering the parse and ordering phrase suffixes, and only
places that agree in the parse need their suffixes looked at:

1. Parse order: what follows each trigger, one row per phrase. Places alone in their class
   are settled, which is nearly all of a corpus without copies.
2. Dictionary order: the suffixes of the remaining phrases, first all of a phrase at once,
   then blocks of 16 where only a part of the phrase can be repeated.
3. Single starts, only in blocks at the edges of copied passages.

Since only equality over ``length`` bytes counts here, classes are told apart by
fingerprints of fixed length rather than by their alphabetical rank, so no suffix has to be
sorted or sent anywhere as text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.fingerprints import BYTE_CODES, RunHasher, text_slices
from salesmart.llm.repeats import listed, packed, repeated_blocks, repeated_runs, text_key, unpacked, with_answers

REACH = 200
TRIGGER_BYTES = 12
BLOCK = 16


def _smallest_ahead(keys: np.ndarray, reach: int) -> np.ndarray:
    """For each i, the minimum of ``keys[i : i + reach]``, from minima over ever wider ranges."""
    least = np.full(len(keys) + reach, np.iinfo(np.uint64).max, np.uint64)
    least[: len(keys)] = keys
    width = 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least[: len(keys)]


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


class Parse:
    """The phrases of one slice of texts, seen from every start of a ``length``-byte string."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.length, self.offsets = length, offsets
        self.hasher = RunHasher(BYTE_CODES[data])
        sizes = np.diff(offsets)
        fits = np.zeros(len(data) + 1, np.int8)
        np.add.at(fits, offsets[:-1], 1)
        np.add.at(fits, np.maximum(offsets[1:] - length + 1, offsets[:-1]), -1)
        self.starts = np.flatnonzero(np.cumsum(fits[:-1], dtype=np.int8))
        # Leftmost of the smallest: 32 bits of the rolling hash, then the position.
        keys = self.hasher.every(TRIGGER_BYTES)
        keys = keys >> np.uint64(32) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
        nearest = _smallest_ahead(keys, REACH)[self.starts] if len(self.starts) else keys[:0]
        self.triggers = (nearest & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def rows(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def blocks(self, width: int, chosen: np.ndarray | slice = slice(None)) -> "Blocks":
        """Starts in blocks of up to ``width``, counted back from their trigger; ``REACH`` takes whole phrases."""
        starts, triggers = self.starts[chosen], self.triggers[chosen]
        ends = triggers - (triggers - starts) // width * width
        # Phrases are chosen whole, so blocks that keep to one are the same whichever are chosen.
        firsts = np.flatnonzero(_changes(ends) | _changes(triggers))
        sizes = np.diff(np.append(firsts, len(ends)))
        low, high = starts[firsts], starts[firsts + sizes - 1] + self.length
        return Blocks(low, high, sizes, self.hasher(ends[firsts], ends[firsts] + self.length - width + 1))

    def around(self, blocks: "Blocks") -> np.ndarray:
        """Fingerprints of the blocks' surroundings."""
        return self.hasher(blocks.low, blocks.high)


@dataclass(frozen=True)
class Blocks:
    """Neighbouring starts: from the first one to the end of the last one's string."""

    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray
    cores: np.ndarray
    """Fingerprints of the bytes that all strings of a block share."""


def _each_slice(length: int, body: Callable) -> Callable:
    """A batch function that parses every slice of texts and yields what ``body`` makes of it."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            for row, data, offsets in text_slices(batch["text"]):
                yield body(batch, row, data, Parse(data, offsets, length))

    return emit


def _run_rows(batch, row, parse, places, **runs):
    keys = batch["key"].take(pa.array(parse.rows(places) + row))
    return pa.RecordBatch.from_arrays([keys, *(pa.array(x.view(np.int64)) for x in runs.values())], ["key", *runs])


def _parse_rows(batch, row, data, parse):
    phrases = parse.blocks(REACH)
    return _run_rows(batch, row, parse, phrases.low, run=phrases.cores)


def _within(batch: pa.RecordBatch, row: int, parse: Parse, width: int, runs: pa.Array) -> np.ndarray:
    """Which starts lie in a block of ``width`` whose core is listed in ``runs``."""
    blocks = parse.blocks(width)
    return np.repeat(np.isin(blocks.cores, listed(runs, row, len(parse.offsets) - 1)), blocks.sizes)


def _phrase_rows(batch, row, data, parse):
    phrases = parse.blocks(REACH, _within(batch, row, parse, REACH, batch["parsed"]))
    return _run_rows(batch, row, parse, phrases.low, core=phrases.cores, around=parse.around(phrases))


def _block_rows(batch, row, data, parse):
    blocks = parse.blocks(BLOCK, _within(batch, row, parse, REACH, batch["phrases"].field("edges")))
    return _run_rows(batch, row, parse, blocks.low, core=blocks.cores, around=parse.around(blocks))


def _start_rows(batch, row, data, parse):
    starts = parse.blocks(1, _within(batch, row, parse, BLOCK, batch["blocks"].field("edges")))
    return _run_rows(batch, row, parse, starts.low, run=starts.cores)


def _open_start_rows(batch, row, data, parse):
    """Starts at edges that do not lie in a block known to be repeated."""
    edges = _within(batch, row, parse, BLOCK, batch["blocks"].field("edges"))
    for width, name in ((REACH, "phrases"), (BLOCK, "blocks")):
        blocks, known = _copied(batch[name].field("throughout"), row, parse, width)
        edges &= ~np.repeat(known, blocks.sizes)
    starts = parse.blocks(1, edges)
    return _run_rows(batch, row, parse, starts.low, run=starts.cores)


def _copied(runs: pa.Array, row: int, parse: Parse, width: int) -> tuple[Blocks, np.ndarray]:
    """Blocks of ``width``, and which of them have a copy of their surroundings according to ``runs``."""
    blocks = parse.blocks(width)
    return blocks, np.isin(parse.around(blocks), listed(runs, row, len(parse.offsets) - 1))


def _kept_rows(batch, row, data, parse):
    count = len(parse.offsets) - 1
    steps = np.zeros(len(data) + 1, np.int64)
    levels = {REACH: batch["phrases"].field("throughout"), BLOCK: batch["blocks"].field("throughout"), 1: batch["singles"]}
    for width, runs in levels.items():
        if len(runs.slice(row, count).flatten()):
            blocks, found = _copied(runs, row, parse, width)
            np.add.at(steps, blocks.low[found], 1)
            np.add.at(steps, blocks.high[found], -1)
    kept = np.cumsum(steps[:-1]) == 0
    # A removed run begins where a byte goes and the one before it stays or is another text's.
    opens = ~kept
    opens[1:] &= kept[:-1]
    firsts = parse.offsets[:-1][np.diff(parse.offsets) > 0]
    opens[firsts] = ~kept[firsts]
    kept_before = np.concatenate(([0], np.cumsum(kept)))[parse.offsets]
    opens_before = np.concatenate(([0], np.cumsum(opens)))[parse.offsets]
    sizes = np.diff(parse.offsets)
    texts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), count, [None, pa.py_buffer(kept_before.astype(np.int64)), pa.py_buffer(data[kept])]
    )
    return pa.RecordBatch.from_arrays(
        [
            batch["doc"].slice(row, count),
            pa.array(sizes),
            pa.array(sizes - np.diff(kept_before)),
            pa.array(np.diff(opens_before)),
            texts.cast(pa.binary()),
        ],
        ["doc", "n_bytes", "n_removed", "n_spans", "kept_bytes"],
    )


def _kept(length: int) -> Callable:
    """What is left of every text; only texts with something repeated are parsed."""
    shorten = _each_slice(length, _kept_rows)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            repeated = batch["phrases"].is_valid()
            yield from shorten([batch.filter(repeated)])
            whole = batch.filter(pc.invert(repeated))
            data = pc.fill_null(whole["text"], "").cast(pa.binary())
            none = pa.array(np.zeros(len(whole), np.int64))
            yield pa.RecordBatch.from_arrays(
                [whole["doc"], pc.binary_length(data).cast(pa.int64()), none, none, data],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept_bytes"],
            )

    return emit


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts anywhere else too.

    Texts are taken as UTF-8 bytes. Strings do not cross texts, may overlap (each other and
    their own copy), and are judged on the input, so all copies go.

    Returns one row per input row: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_bytes``, which is binary because a removed run may
    end within a character. Null texts count as empty; texts shorter than ``length`` are
    kept whole; repeated rows are places of their own, also under a repeated or null id.
    Other columns are ignored.
    """
    if length < 2 * REACH:
        raise ValueError(f"length must be at least {2 * REACH} bytes")
    kind = docs.schema[id_col].dataType
    texts = docs.select(text_key(F.col(id_col), kind).alias("key"), F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    long = lambda *names: T.StructType([T.StructField(name, T.LongType()) for name in names])
    parsed = repeated_runs(texts.mapInArrow(_each_slice(length, _parse_rows), long("key", "run")))
    rows = lambda found, of, *names: found.mapInArrow(_each_slice(length, of), long("key", *names))
    texts = packed(texts)
    phrases = with_answers(texts, parsed=parsed).filter("parsed is not null")
    texts = with_answers(texts, phrases=repeated_blocks(rows(phrases, _phrase_rows, "core", "around")))
    blocks = texts.filter("size(phrases.edges) > 0")
    texts = with_answers(texts, blocks=repeated_blocks(rows(blocks, _block_rows, "core", "around")))
    edges = texts.filter("size(blocks.edges) > 0")
    singles = repeated_runs(rows(edges, _start_rows, "run"), asked=rows(edges, _open_start_rows, "run"))
    result = T.StructType([T.StructField("doc", kind), *long("n_bytes", "n_removed", "n_spans"), T.StructField("kept_bytes", T.BinaryType())])
    return with_answers(texts, singles=singles).mapInArrow(_kept(length), result).withColumnRenamed("doc", id_col)
