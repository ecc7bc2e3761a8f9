"""Proofs against a plain Merkle tree, for parts of the leaves of any size."""

from collections import Counter

import plain
import pytest

from salesmart.llm.merkle import climb, fold, joined_hash, leaf_hash, missing_nodes, prove_documents

RESULT = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def changed(text):
    return None if text is None else text.replace("e", "3")


@pytest.mark.parametrize("sources", [1, 3, 700])
def test_one_large_source_or_many_small_ones(spark, sources):
    rows = [(i, f"s{i % sources}" if i % 5 else "s0", "x") for i in range(1500)]
    docs = spark.createDataFrame(rows, "id long, source string, text string")
    found = prove_documents(docs, ("id", "source", "text"), part_levels=1)
    assert Counter(map(tuple, found.select("id", *RESULT[1:]).collect())) == plain.merkle_proofs(rows, rows)
    row = found.first()
    assert fold(row["leaf"], zip(row["proof"][::2], row["proof"][1::2], strict=True)) == row["root"]


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 257, 5000])
def test_missing_nodes_are_just_what_the_root_needs(leaves):
    level, everything = [joined_hash([str(i)]) for i in range(leaves)], {}
    hashes, depth = level, 0
    while True:
        everything |= {(depth, i): x for i, x in enumerate(level)}
        if len(level) == 1:
            break
        level, depth = [joined_hash(level[i : i + 16]) for i in range(0, len(level), 16)], depth + 1
    for first in {0, leaves // 3, leaves - 1}:
        for last in {first, min(leaves - 1, first + 40), leaves - 1}:
            wanted = list(missing_nodes(first, last, leaves))
            used = set()

            class Fetched(dict):
                def __getitem__(self, key):
                    used.add(key)
                    return super().__getitem__(key)

            levels = climb(hashes[first : last + 1], first, leaves, Fetched({x: everything[x] for x in wanted}))
            assert levels[-1] == (0, level)
            assert used == set(wanted) and len(wanted) == len(used)


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, None, None), (None, "a", ""), (2, "a", None)]
    docs = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, source string, text string, hash string")
    found = prove_documents(docs, ("doc_id", "source", "text"))
    assert Counter(map(tuple, found.select(RESULT).collect())) == plain.merkle_proofs(rows, rows)
