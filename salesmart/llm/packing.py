"""Packing of tokenised documents into training sequences of even cost.

A step over a batch of sequences lasts as long as its dearest one. The cost of a piece of a
document is linear in its tokens for the dense layers and quadratic for attention, which sees
one document at a time; so a sequence with one long document costs more than one with many
short ones. Documents are dealt in descending order, each to the cheapest sequence that still
has room for it. One that fits nowhere whole fills the largest gap and goes on with the rest.

Sequences are packed within each task, a bounded number of tokens at a time, so no token is
ever moved between executors. Every bundle fills its sequences to the last token; what is left
over forms sequences whose lengths are powers of two and need no padding either.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tiktoken import Encoding

#: Where the vocabulary's text is cut before its bytes are merged.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
END_OF_TEXT = "<|endoftext|>"
#: Tokens packed together: 1,024 sequences of 2,048.
BUNDLE_TOKENS = 1 << 21
#: A token's dense layers cost as much as attention to six times the model's width.
MODEL_WIDTH = 1024
_SEQUENCE_BITS = 33


def load_encoding(ranks: bytes) -> Encoding:
    """The byte-level vocabulary listed in ``ranks``: a base64 token and its id on each line."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)})


def piece_cost(tokens: int) -> int:
    return tokens * (6 * MODEL_WIDTH + tokens)


def pack(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences for documents of ``sizes`` tokens, each a list of ``(document, start, length)``.

    All sequences hold ``capacity`` tokens but for the last few, which hold the powers of two
    that the remaining tokens add up to.
    """
    whole = [(i, at, capacity) for i, size in enumerate(sizes) for at in range(0, size - capacity + 1, capacity)]
    rests = [(size % capacity, i, size - size % capacity) for i, size in enumerate(sizes) if size % capacity]
    count = sum(size for size, _, _ in rests) // capacity
    sequences: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    free, costs = np.full(count, capacity), np.zeros(count, np.int64)
    left = []
    for size, document, start in sorted(rests, key=lambda x: (-x[0], x[1])):
        while size:
            fitting = np.flatnonzero(free >= size)
            if len(fitting):
                chosen = fitting[np.argmin(costs[fitting])]
            elif count and free.max():
                chosen = np.argmax(free)
            else:
                left.append((document, start, size))
                break
            length = min(size, int(free[chosen]))
            sequences[chosen].append((document, start, length))
            free[chosen] -= length
            costs[chosen] += piece_cost(length)
            start, size = start + length, size - length
    return [[piece] for piece in whole] + sequences + _powers_of_two(left)


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """The pieces in sequences as long as the powers of two in their sum, largest first."""
    total, sequences = sum(length for _, _, length in pieces), []
    pieces = pieces[::-1]
    for room in (1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1):
        sequences.append([])
        while room:
            document, start, length = pieces.pop()
            taken = min(room, length)
            sequences[-1].append((document, start, taken))
            if taken < length:
                pieces.append((document, start + taken, length - taken))
            room -= taken
    return sequences


def _rows(ids: list, tokens: list[np.ndarray], capacity: int, first_sequence: int) -> tuple[int, pa.RecordBatch]:
    """The pieces of one bundle of documents, and the number of sequences they fill."""
    sequences = pack([len(x) for x in tokens], capacity)
    pieces = [(n, *piece) for n, sequence in enumerate(sequences) for piece in sequence]
    number, document, start, length = np.array(pieces, np.int64).reshape(-1, 4).T
    ends = np.cumsum(length)
    opens = np.concatenate(([0], ends))[np.searchsorted(number, number)]
    columns = {
        "doc": pa.array(ids).take(pa.array(document)),
        "start": pa.array(start),
        "length": pa.array(length),
        "token_ids": pa.array([tokens[i][a : a + n].tobytes() for _, i, a, n in pieces], pa.binary()),
        "doc_tokens": pa.array(np.array([len(x) for x in tokens], np.int64)[document]),
        "sequence_id": pa.array(number + first_sequence),
        "offset": pa.array(ends - length - opens),
    }
    return len(sequences), pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _packer(ranks: Callable[[], bytes], capacity: int, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks())
        sequence = TaskContext.get().partitionId() << _SEQUENCE_BITS
        ids, tokens, waiting = [], [], 0
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            for i in range(batch.num_rows):
                found = encoding.encode_to_numpy(texts[i].as_py(), allowed_special="all")
                ids.append(batch["doc"][i].as_py())
                tokens.append(np.append(found, end_id).astype("<u4"))
                waiting += len(tokens[-1])
                if waiting >= BUNDLE_TOKENS:
                    used, rows = _rows(ids, tokens, capacity, sequence)
                    yield rows
                    ids, tokens, waiting, sequence = [], [], 0, sequence + used
        if tokens:
            yield _rows(ids, tokens, capacity, sequence)[1]

    return run


def pack_documents(
    docs: DataFrame, ranks: bytes, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every document, end it with ``end_id`` and pack all tokens into sequences.

    ``ranks`` holds a vocabulary as ``load_encoding`` reads it. Returns one row per piece:
    ``id_col``, ``start`` (tokens of its document before it), ``length``, ``token_ids``
    (little-endian, 32 bits each), ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens
    before it in its sequence). Pieces of a sequence follow each other without gaps.

    Null and empty texts are the end token alone. Repeated rows, also under a repeated or null
    id, are packed one by one. Other columns are ignored. A task that runs again gives the
    same sequences if it reads the same rows in the same order.
    """
    kind = docs.schema[id_col].dataType
    longs = lambda *names: [T.StructField(name, T.LongType()) for name in names]
    schema = T.StructType(
        [
            T.StructField("doc", kind),
            *longs("start", "length"),
            T.StructField("token_ids", T.BinaryType()),
            *longs("doc_tokens", "sequence_id", "offset"),
        ]
    )
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_packer(lambda: shared.value, capacity, end_id), schema).withColumnRenamed("doc", id_col)
