"""Packed sequences hold every token once, without gaps or padding, at even cost."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from salesmart.llm.packing import pack, pack_documents, piece_cost


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def ids_of(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [x.ids + [1] for x in tokenizer.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def check_sequences(pieces, capacity):
    """Sequences have no gaps, and each is full or as long as a power of two."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at and length > 0
            at += length
        assert at == capacity or at < capacity and at.bit_count() == 1


def test_odd_texts_are_encoded_as_the_tokenizer_does(spark, ranks):
    texts = ["<|endoftext|> a<|endoftext|>", "　\x85 \x1c a\r\n\n  ", "é" * 3000, "it's  DON'T'll 12٣", "﻿​👩‍👩‍👧 ", "ab" * 600_000, " \n" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = defaultdict(dict)
    for piece in pack_documents(docs, ranks).collect():
        found[piece["doc_id"]][piece["start"]] = piece["token_ids"]
    for doc, ids in enumerate(ids_of(texts)):
        assert np.frombuffer(b"".join(x for _, x in sorted(found[doc].items())), "<u4").tolist() == ids


def test_costs_are_more_even_than_first_fit():
    sizes = (np.random.default_rng(1).lognormal(5, 1, 4000).astype(int) % 1500 + 1).tolist()
    sequences = [x for x in pack(sizes, 2048) if sum(n for _, _, n in x) == 2048]
    assert sum(map(len, sequences)) < len(sizes) * 1.1
    first_fit = []
    for size in sorted(sizes, reverse=True):
        for own in first_fit:
            if sum(own) + size <= 2048:
                own.append(size)
                break
        else:
            first_fit.append([size])
    costs = [sum(piece_cost(n) for _, _, n in x) for x in sequences]
    others = [sum(map(piece_cost, own)) for own in first_fit if sum(own) > 2000]
    assert np.std(costs) < 0.5 * np.std(others) and max(costs) <= max(others)


def test_repeated_and_empty_rows_are_packed_one_by_one(spark, ranks):
    docs = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (None, None, 1), (2, "", 2)], "doc_id long, text string, start int")
    rows = pack_documents(docs, ranks).collect()
    assert sorted((row["doc_id"] or 0) for row in rows for _ in range(row["length"])) == [0, 1, 1, 1, 1, 1, 1, 2]
