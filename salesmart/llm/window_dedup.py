"""Removal of word sequences that occur more than once in a corpus, by difference-cover anchors.

A repeated window of ``window`` words need not start at comparable positions in two texts,
so hashing windows at every n-th word would miss matches. A difference cover D modulo v has
a pair of elements for every difference: whatever the two starts are, some shift below v
puts both texts on positions whose remainder is in D. So only positions in the cover are
hashed (5 of every 21), each with the ``window - 20`` words that follow. Two equal windows
always share such an anchor. Anchors found twice are then extended: first to all windows
around them at once and, where only some of those can be repeated, to each single one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.fingerprints import SPACED, RunHasher, split_words, text_slices
from salesmart.llm.repeats import listed, packed, repeated_blocks, repeated_runs, text_key, unpacked, with_answers

PERIOD = 21
#: A perfect difference set: every remainder 1..20 is the difference of exactly one pair.
COVER = (3, 6, 7, 12, 14)
IN_COVER = np.isin(np.arange(PERIOD), COVER)


class Anchored:
    """The words of one slice of texts, with its anchors and the windows around each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self.words = split_words(data, offsets, SPACED)
        self.hasher = RunHasher(self.words.hashes)
        at, runs = self.words.windows(window - PERIOD + 1)
        rows = self.words.rows[at]
        chosen = IN_COVER[(at - self.words.firsts[rows]) % PERIOD]
        self.anchors, self.rows = at[chosen], rows[chosen]
        # Anchors only propose places, so 48 bits will do and need less room on the way.
        self.cores = runs[chosen] >> np.uint64(16)
        self.low = np.maximum(self.anchors - PERIOD + 1, self.words.firsts[self.rows])
        self.high = np.minimum(self.anchors + window, self.words.firsts[self.rows + 1])

    def around(self) -> np.ndarray:
        """Fingerprints of all windows around each anchor together.

        Several anchors of a short text can have all of it around them. Their place in it tells
        them apart, so that one text never counts as a copy of itself.
        """
        firsts = self.words.firsts
        whole = (self.low == firsts[self.rows]) & (self.high == firsts[self.rows + 1])
        return self.hasher(self.low, self.high) + np.where(whole, self.anchors - self.low, 0).astype(np.uint64)

    def covered(self, chosen: np.ndarray) -> np.ndarray:
        """Which words lie around a chosen anchor."""
        steps = np.zeros(len(self.words.rows) + 1, np.int64)
        np.add.at(steps, self.low[chosen], 1)
        np.add.at(steps, self.high[chosen], -1)
        return np.cumsum(steps[:-1]) > 0

    def copied(self, blocks: pa.Array, row: int, count: int) -> np.ndarray:
        """Which words lie around an anchor whose surroundings have a copy."""
        return self.covered(np.isin(self.around(), listed(blocks.field("throughout"), row, count)))


def _run_rows(batch: pa.RecordBatch, rows: np.ndarray, **runs: np.ndarray) -> pa.RecordBatch:
    keys = batch["key"].take(pa.array(rows))
    return pa.RecordBatch.from_arrays([keys, *(pa.array(x.view(np.int64)) for x in runs.values())], ["key", *runs])


def _each_slice(window: int, body: Callable) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            for row, data, offsets in text_slices(batch["text"]):
                yield body(batch, row, len(offsets) - 1, Anchored(data, offsets, window), window)

    return emit


def _anchor_rows(batch, row, count, texts, window):
    return _run_rows(batch, texts.rows + row, run=texts.cores)


def _block_rows(batch, row, count, texts, window):
    shared = np.isin(texts.cores, listed(batch["anchors"], row, count)) & (texts.high - texts.low >= window)
    return _run_rows(batch, texts.rows[shared] + row, core=texts.cores[shared], around=texts.around()[shared])


def _inside(marked: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` words from ``at`` consist of marked words."""
    before = np.concatenate(([0], np.cumsum(marked)))
    return before[at + size] - before[at] == size


def _window_rows(batch, row, count, texts, window, unknown=False):
    edges = np.isin(texts.cores, listed(batch["blocks"].field("edges"), row, count))
    at, runs = texts.words.windows(window)
    chosen = _inside(texts.covered(edges), at, window)
    if unknown:
        chosen &= ~_inside(texts.copied(batch["blocks"], row, count), at, window)
    return _run_rows(batch, texts.words.rows[at[chosen]] + row, run=runs[chosen])


def _open_window_rows(*of):
    """Windows at edges that have a word not yet known to go."""
    return _window_rows(*of, unknown=True)


def _result(docs: pa.Array, kept: list[list[bytes]], removed: np.ndarray) -> pa.RecordBatch:
    texts = pa.array([b" ".join(words) for words in kept], pa.binary()).cast(pa.string())
    counts = pa.array(removed + np.array([len(words) for words in kept], np.int64))
    return pa.RecordBatch.from_arrays([docs, counts, pa.array(removed), texts], ["doc", "n_words", "n_removed", "kept_text"])


def _remove(window: int):
    def shortened(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, data, offsets in text_slices(batch["text"]):
            count = len(offsets) - 1
            anchored = Anchored(data, offsets, window)
            words = anchored.words
            kept = ~anchored.copied(batch["blocks"], row, count)
            at, runs = words.windows(window)
            at = at[np.isin(runs, listed(batch["windows"], row, count))]
            steps = np.zeros(len(words.rows) + 1, np.int64)
            steps[at] += 1
            steps[at + window] -= 1
            kept &= np.cumsum(steps[:-1]) == 0
            texts, removed = [], np.zeros(count, np.int64)
            for i in range(count):
                mask = kept[words.firsts[i] : words.firsts[i + 1]]
                pieces = data[offsets[i] : offsets[i + 1]].tobytes().split()
                removed[i] = len(mask) - int(mask.sum())
                texts.append([pieces[k] for k in np.flatnonzero(mask)] if removed[i] else pieces)
            yield _result(batch["doc"].slice(row, count), texts, removed)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            repeated = batch["blocks"].is_valid()
            yield from shortened(batch.filter(repeated))
            whole = batch.filter(pc.invert(repeated))
            texts = pc.fill_null(whole["text"], "").cast(pa.binary()).to_pylist()
            yield _result(whole["doc"], [text.split() for text in texts], np.zeros(len(texts), np.int64))

    return emit


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that starts anywhere else too.

    Words are runs without white space, compared as they are. Runs do not cross texts, may
    overlap, and are judged on the input, so all copies go, in one text or in several.

    Returns one row per input row: ``id_col``, ``n_words``, ``n_removed`` and ``kept_text``
    (the kept words, joined by one space). Null and empty texts have no words and an empty
    ``kept_text``; texts shorter than the window are kept whole; repeated rows count as
    places of their own, also under a repeated or null id. Other columns are ignored.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    kind = docs.schema[id_col].dataType
    texts = docs.select(text_key(F.col(id_col), kind).alias("key"), F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    long = lambda *names: T.StructType([T.StructField(name, T.LongType()) for name in names])
    rows = lambda found, of, *names: found.mapInArrow(_each_slice(window, of), long("key", *names))
    anchors = repeated_runs(rows(texts, _anchor_rows, "run"))
    texts = packed(texts)
    anchored = with_answers(texts, anchors=anchors).filter("anchors is not null")
    texts = with_answers(texts, blocks=repeated_blocks(rows(anchored, _block_rows, "core", "around")))
    edges = texts.filter("size(blocks.edges) > 0")
    windows = repeated_runs(rows(edges, _window_rows, "run"), asked=rows(edges, _open_window_rows, "run"))
    result = T.StructType([T.StructField("doc", kind), *long("n_words", "n_removed"), T.StructField("kept_text", T.StringType())])
    return with_answers(texts, windows=windows).mapInArrow(_remove(window), result).withColumnRenamed("doc", id_col)
