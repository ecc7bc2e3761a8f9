import random

import plain

from salesmart.llm.near_duplicates import LEAF, drop_near_duplicates, near_duplicates


def crowd(chooser, size):
    """Near copies of one text, some so changed that only a few others are close to them."""
    words = [f"w{i}" for i in range(100)]
    rows = []
    for _ in range(size):
        own = list(words)
        for _ in range(chooser.choice([0, 1, 1, 1, 2, 3])):
            own[chooser.randrange(len(own))] = f"x{chooser.randrange(40)}"
        rows.append(" ".join(own))
    return rows


def test_crowds_larger_than_a_node_lose_no_link(spark):
    chooser = random.Random(3)
    texts = crowd(chooser, LEAF + 300) + [f"alone {i} " * 4 for i in range(20)]
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, percent=85)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == plain.components(rows, 3, 85)


def test_dropping_keeps_columns_and_texts_without_words(spark):
    rows = [(3, "a b c d e f", "x"), (1, "A b c d e f", "y"), (5, None, "z"), (6, "", None), (None, "lonely", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([row for row in docs.collect() if row["doc_id"] != 3], key=str)
