"""Finding benchmark passages in training texts, so that they can be removed before training.

The benchmark's word windows are normalised, fingerprinted and broadcast as a sorted set;
every training text's windows are looked up in it, and each hit is verified on its words.
A benchmark larger than ``block_bytes`` is cut into blocks. Each is broadcast, looked up in all
texts and dropped before the next one is loaded, so what is held in memory has a fixed bound.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.fingerprints import ALPHANUMERIC_FOLDED, split_words, text_slices

_PLAIN = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(
    range(128, 256)
)
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPANS = "array<struct<first:bigint,last:bigint>>"
REPORT = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>"


def _plain(data: np.ndarray) -> bytes:
    """Lower-case words joined by one space."""
    return b" ".join(data.tobytes().translate(_PLAIN).split())


@dataclass
class WindowSet:
    """Windows of one length: sorted fingerprints, the words behind each, and the items that have it."""

    size: int
    hashes: np.ndarray
    words: list[bytes]
    items: list[list[str]]
    sieve: np.ndarray
    """Marks the leading bits of all fingerprints, to turn most lookups away at once."""
    shift: np.uint64


def window_sets(items: list[tuple[str | None, str | None]], window: int) -> list[WindowSet]:
    """Index the windows of ``(id, text)`` items; an item with fewer words is one window."""
    found: dict[int, dict[int, tuple[bytes, set]]] = defaultdict(dict)
    texts = pa.array([text for _, text in items], pa.large_string())
    for row, data, offsets in text_slices(texts):
        words = split_words(data, offsets, ALPHANUMERIC_FOLDED)
        counts = np.diff(words.firsts)
        for size in sorted({min(window, n) for n in counts.tolist()} - {0}):
            for at, run in zip(*(x.tolist() for x in words.windows(size)), strict=True):
                i = int(words.rows[at])
                if size == window or counts[i] == size:
                    text = _plain(data[words.starts[at] : words.ends[at + size - 1]])
                    found[size].setdefault(run, (text, set()))[1].add(items[row + i][0])
    sets = []
    for size, runs in found.items():
        hashes = np.array(sorted(runs), np.uint64)
        bits = max(10, int(len(hashes) * 16).bit_length())
        shift = np.uint64(64 - bits)
        sieve = np.zeros(1 << bits, bool)
        sieve[(hashes >> shift).astype(np.int64)] = True
        ordered = [runs[run] for run in hashes.tolist()]
        names = [sorted(x for x in ids if x is not None) for _, ids in ordered]
        sets.append(WindowSet(size, hashes, [text for text, _ in ordered], names, sieve, shift))
    return sets


def scan_slice(data: np.ndarray, offsets: np.ndarray, sets: list[WindowSet]) -> list[dict]:
    """For each text: its number of words, the word spans inside known windows, and the items hit."""
    words = split_words(data, offsets, ALPHANUMERIC_FOLDED)
    steps = np.zeros(len(words.rows) + 1, np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for known in sets:
        at, runs = words.windows(known.size)
        near = known.sieve[(runs >> known.shift).astype(np.int64)]
        at, runs = at[near], runs[near]
        places = np.minimum(np.searchsorted(known.hashes, runs), len(known.hashes) - 1)
        same = known.hashes[places] == runs
        for i, k in zip(at[same].tolist(), places[same].tolist(), strict=True):
            if _plain(data[words.starts[i] : words.ends[i + known.size - 1]]) == known.words[k]:
                steps[i] += 1
                steps[i + known.size] -= 1
                items[int(words.rows[i])].update(known.items[k])
    report = [{"n_words": n, "spans": [], "items": []} for n in np.diff(words.firsts).tolist()]
    if items or steps.any():
        hit = np.cumsum(steps[:-1]) > 0
        for i in np.unique(words.rows[hit]).tolist():
            own = np.concatenate(([False], hit[words.firsts[i] : words.firsts[i + 1]], [False]))
            edges = np.flatnonzero(own[1:] != own[:-1]).reshape(-1, 2)
            report[i]["spans"] = [{"first": a, "last": b - 1} for a, b in edges.tolist()]
            report[i]["items"] = sorted(items[i])
    return report


def _joined_spans(spans: Column) -> Column:
    """Overlapping or adjoining word spans of several blocks as disjoint ones, in order."""
    start = F.array().cast(SPANS)

    def add(done: Column, span: Column) -> Column:
        before = F.try_element_at(done, F.lit(-1))
        merged = F.struct(before["first"].alias("first"), F.greatest(before["last"], span["last"]).alias("last"))
        touches = F.coalesce(before["last"] + 1 >= span["first"], F.lit(False))
        return F.when(
            touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(merged))
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.sort_array(spans), start, add)


def _scanner(known: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf(REPORT)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [x for _, data, offsets in text_slices(batch) for x in scan_slice(data, offsets, known.value)]
            yield pa.array(found, _ARROW_REPORT)

    return scan


def _blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Distinct ``(id, text)`` of the benchmark, dealt by text into blocks of about ``block_bytes``."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    return [items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct() for block in range(blocks)]


def with_leak_report(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text_col: str = "text",
    report_col: str = "report",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """``docs`` with a column that reports which benchmark ``items`` occur in the text.

    Words are runs of letters and digits without regard to the case of A-Z. A window is
    ``window`` consecutive words of an item, or all its words if it has fewer; items without
    words are never found. The report is a struct: ``n_words``, ``spans`` (disjoint runs of
    word positions, both ends included, covered by any occurrence) and ``items`` (sorted ids,
    as strings, of the items with a window in the text).

    Null texts have no words. Items that repeat an id count once; an item without an id
    still marks its words but is not listed. An existing ``report_col`` is replaced.
    """
    items = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).filter("text is not null")
    context = docs.sparkSession.sparkContext
    blocks = _blocks(items, block_bytes)
    text = F.col(text_col)

    def scanned(rows: DataFrame, text: Column, block: DataFrame) -> tuple[DataFrame, Broadcast]:
        known = context.broadcast(window_sets([tuple(row) for row in block.collect()], window))
        return rows.withColumn(report_col, _scanner(known)(text)), known

    if len(blocks) == 1:
        return scanned(docs, text, blocks[0])[0]
    found = None
    for block in blocks:
        report, known = scanned(docs.select(F.md5(text).alias("of_text"), text.alias("text")), F.col("text"), block)
        # Equal texts have equal reports. What is found is written before the next block is loaded.
        hits = report.filter(F.size(F.col(report_col)["spans"]) > 0).groupBy("of_text").agg(F.any_value(report_col).alias("hit")).checkpoint()
        known.destroy()
        found = hits if found is None else found.union(hits)
    merged = found.groupBy("of_text").agg(
        F.flatten(F.collect_list("hit.spans")).alias("spans"), F.flatten(F.collect_list("hit.items")).alias("items")
    )
    report = F.struct(
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(_joined_spans(F.col("hits.spans")), F.array().cast(SPANS)).alias("spans"),
        F.coalesce(F.array_sort(F.array_distinct("hits.items")), F.array().cast("array<string>")).alias("items"),
    )
    joined = docs.join(merged.select("of_text", F.struct("spans", "items").alias("hits")), F.md5(text) == F.col("of_text"), "left")
    return joined.withColumn(report_col, report).select(*(F.col(x) for x in docs.columns if x != report_col), report_col)


_ARROW_REPORT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def drop_leaked(docs: DataFrame, items: DataFrame, window: int = 10, **options) -> DataFrame:
    """The rows of ``docs``, unchanged, that share no ``window`` words in a row with the benchmark.

    Shorter items, such as an answer of one word, stand in clean texts too and drop nothing.
    """
    report = "_leak_report"
    long_span = F.exists(F.col(report)["spans"], lambda x: x["last"] - x["first"] + 1 >= window)
    return with_leak_report(docs, items, window, report_col=report, **options).filter(~long_span).drop(report)
