"""A text quality classifier: logistic regression on hashed word n-grams.

Single words and pairs of neighbouring words are hashed into a fixed number of weights, once
as they are and once as shapes, in which all letters are alike. Two more tokens say how long
the text is and how much of it repeats. The weights are
trained one text at a time by follow-the-regularised-leader updates, which keep rare and
uninformative weights at zero. A text's score is the sparse dot product of its distinct
n-grams with the weights, so scoring reads each text once and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.fingerprints import BYTE_CODES, SPACED_FOLDED, RunHasher, mix, split_words, text_slices

BITS = 18


@dataclass(frozen=True)
class Training:
    """Learning rate and penalties, passes over the sample, and the most texts to learn from."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    passes: int = 3
    max_texts: int = 20_000


def _shape_codes() -> np.ndarray:
    codes = BYTE_CODES.copy()
    codes[[b for b in range(256) if b > 127 or chr(b).isalpha()]] = BYTE_CODES[ord("a")]
    codes[[ord(x) for x in "0123456789"]] = BYTE_CODES[ord("0")]
    return codes


SHAPE_CODES = _shape_codes()


def _features(words: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Distinct hashed n-grams of one text."""
    grams = [x for x in (words, shapes)] + [mix(x[:-1] * np.uint64(3) + x[1:]) for x in (words, shapes)]
    kinds = len(np.unique(grams[2]))
    about = np.array([int(np.log2(len(words) + 1)), 100 + 10 * (kinds + 1) // (len(grams[2]) + 1)], np.uint64)
    return np.unique(np.concatenate([*grams, mix(about + np.uint64(1))]) >> np.uint64(64 - BITS)).astype(np.int64)


def _each_text(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(texts):
        words = split_words(data, offsets, SPACED_FOLDED)
        shapes = RunHasher(SHAPE_CODES[data])(words.starts, words.ends)
        for first, end in zip(words.firsts[:-1], words.firsts[1:], strict=True):
            yield _features(words.hashes[first:end], shapes[first:end])


def _chance(total: float) -> float:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def fit_weights(texts: pa.Array, labels: np.ndarray, training: Training) -> np.ndarray:
    """Weights after ``training.passes`` rounds; the last one is the bias."""
    examples = list(_each_text(texts))
    sums, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        z, n = sums[at], squares[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - training.l1, 0)
        return -shrunk / ((training.beta + np.sqrt(n)) / training.alpha + training.l2)

    for _ in range(training.passes):
        for features, label in zip(examples, labels.tolist(), strict=True):
            at = np.append(features, 1 << BITS)
            size = 1 / np.sqrt(len(at))
            now = weights(at)
            slope = (_chance(now.sum() * size) - label) * size
            step = (np.sqrt(squares[at] + slope * slope) - np.sqrt(squares[at])) / training.alpha
            sums[at] += slope - step * now
            squares[at] += slope * slope
    return weights(slice(None)).astype(np.float32)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int = Training.max_texts, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(text, label)`` for at most ``max_texts`` rows of ``labels(id_col, label)``, taken in hashed order.

    The chosen labels are bounded and so broadcast; the texts of ``docs`` stay where they are.
    """
    chosen = labels.select(F.col(id_col).alias("of_doc"), "label").filter("label is not null and of_doc is not null")
    chosen = chosen.orderBy(F.xxhash64("of_doc", "label"), "of_doc", "label").limit(max_texts)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("doc") == F.col("of_doc")).select("text", "label")


def train(labelled: DataFrame, training: Training = Training()) -> np.ndarray:
    """Learn from ``labelled(text, label)``, on at most ``max_texts`` rows in hashed order.

    Updates are sequential, so one task learns from the bounded sample; only the weights,
    of fixed size, come back. Rows without a label are left out and null texts count as
    empty. Without any labelled row all weights are zero and every score is one half.
    """
    sample = (
        labelled.filter("label is not null")
        .select("text", F.col("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("text", "label"), "text", "label")
        .limit(training.max_texts)
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            table = pa.Table.from_batches(parts)
            weights = fit_weights(table["text"], table["label"].to_numpy(), training)
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    found = sample.coalesce(1).mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], np.float32) if found else np.zeros((1 << BITS) + 1, np.float32)


def quality_score(docs: DataFrame, text: Column, weights: np.ndarray) -> Column:
    """A column of scores from 0 to 1, higher for texts like those labelled 1. Null counts as empty."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = model.value
        for batch in batches:
            totals = [(known[x].sum() + known[-1]) / np.sqrt(len(x) + 1) for x in _each_text(batch)]
            yield pa.array(_chance(np.array(totals, np.float64)))

    return score(text)
