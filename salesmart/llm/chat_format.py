"""Conversations as training text with a loss mask on what the assistant says.

A conversation is rendered whole, encoded once with character offsets, and its tokens are
matched to the assistant's spans by binary search. Encoding turns one by one would cut
tokens differently from what the model sees, so the mask is aligned after encoding.

Each turn is ``<|im_start|>role``, a new line, the text, ``<|im_end|>``, a new line. Texts
cannot forge a marker: every ``<|`` inside them gets a backslash after the ``<`` (and
``<\\|`` another one), which ``parse_conversation`` takes away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, processors

START, END, ROLE_BREAK = "<|im_start|>", "<|im_end|>", "<|newline|>"
_CONTROL = re.compile(r"<(\\*)\|")
#: Characters rendered before they are encoded together.
BATCH_CHARS = 1 << 20

SPAN = T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())])


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the character spans of its assistant texts."""
    pieces, spans, at = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        head = f"{START}{escape(role).replace(chr(10), ROLE_BREAK)}\n"
        if role == "assistant" and text:
            spans.append((at + len(head), at + len(head) + len(text)))
        pieces += head, text, END, "\n"
        at += len(head) + len(text) + len(END) + 1
    return "".join(pieces), spans


def mask_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[dict]]:
    """Which tokens overlap a span, and the characters they share with it, joined up.

    ``offsets`` holds each token's first character and the one after its last; both tokens
    and spans are in order. A token may reach over the edge of a span, or hold only part of
    a character, so the shared characters are kept beside the mask.
    """
    if not spans or not len(offsets):
        return np.zeros(len(offsets), bool), []
    starts, ends = np.array(spans, np.int64).T
    nearest = np.minimum(np.searchsorted(ends, offsets[:, 0], "right"), len(ends) - 1)
    first = np.maximum(offsets[:, 0], starts[nearest])
    end = np.minimum(offsets[:, 1], ends[nearest])
    inside = first < end
    first, end = first[inside], np.maximum.accumulate(end[inside])
    if not len(first):
        return inside, []
    opens = np.flatnonzero(np.concatenate(([True], first[1:] > end[:-1])))
    closes = np.append(opens[1:], len(first)) - 1
    return inside, [{"first": a, "end": b} for a, b in zip(first[opens].tolist(), end[closes].tolist(), strict=True)]


def load_tokenizer(definition: str) -> Tokenizer:
    """A byte-level tokenizer with the turn markers as tokens and offsets that include spaces."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([START, END])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_json: str) -> DataFrame:
    """Render, encode and mask every conversation of ``turns(conv_id, turn, role, text)``.

    ``tokenizer_json`` is the definition of a byte-level tokenizer, as text. Returns one row
    per conversation: ``conv_id``, ``n_turns``, ``formatted``, ``token_ids``, ``loss_mask``
    (one 0 or 1 per token) and ``loss_spans`` (characters of ``formatted`` under the mask).

    Turns are ordered by ``turn``, ties by role and text; repeated rows are repeated turns.
    Null roles and texts count as empty, a null turn comes first, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. A conversation is one
    training sample, so it is expected to fit in one row.
    """
    schema = T.StructType(
        [
            turns.schema["conv_id"],
            T.StructField("n_turns", T.LongType()),
            T.StructField("formatted", T.StringType()),
            T.StructField("token_ids", T.ArrayType(T.IntegerType())),
            T.StructField("loss_mask", T.ArrayType(T.ByteType())),
            T.StructField("loss_spans", T.ArrayType(SPAN)),
        ]
    )
    definition = turns.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(conversations: list[tuple], tokenizer: Tokenizer) -> pa.RecordBatch:
        encoded = tokenizer.encode_batch([x[2] for x in conversations], add_special_tokens=False)
        masks = [mask_tokens(np.array(e.offsets, np.int64).reshape(-1, 2), x[3]) for e, x in zip(encoded, conversations, strict=True)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([x[0] for x in conversations]),
                pa.array([x[1] for x in conversations], pa.int64()),
                pa.array([x[2] for x in conversations], pa.string()),
                pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
                pa.array([mask.astype(np.int8) for mask, _ in masks], pa.list_(pa.int8())),
                pa.array([spans for _, spans in masks], pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
            ],
            schema.names,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, waiting, size = load_tokenizer(definition.value), [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                ordered = batch["turns"][i].as_py()
                text, spans = render(ordered)
                waiting.append((batch["conv_id"][i].as_py(), len(ordered), text, spans))
                size += len(text)
                if size >= BATCH_CHARS:
                    yield encode(waiting, tokenizer)
                    waiting, size = [], 0
        if waiting:
            yield encode(waiting, tokenizer)

    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        .mapInArrow(run, schema)
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")

    def turn(block: Column) -> Column:
        body = F.substring(block, F.lit(len(START) + 1), F.length(block))
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(role) + 2, F.length(body))
        return F.struct(
            unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text")
        )

    return F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turn)


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, as the assistant wrote it."""
    return F.array_join(
        F.transform(loss_spans, lambda x: unescape(F.substring(formatted, (x["first"] + 1).cast("int"), (x["end"] - x["first"]).cast("int")))),
        "",
    )


def conversation_digests(turns: DataFrame, tokenizer_json: str) -> DataFrame:
    """Format every conversation and describe what can be read back from the result.

    ``n_turns`` counts the turns, ``turns_sha256`` covers role and text of every turn, each followed by a new line;
    ``loss_chars`` and ``loss_sha256`` the text under the loss mask.
    """
    formatted = format_conversations(turns, tokenizer_json)
    said = F.transform(parse_conversation(F.col("formatted")), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    learned = masked_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select(
        "conv_id",
        F.size(said).cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.aggregate("loss_mask", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_loss_tokens"),
    )
