"""Inputs that once broke an operator: clashing column names, very long texts, short benchmark items, repeated rows."""

import random
import time

import plain
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import leak_scan, license_scan, mixing, quality_model, quality_rules, secret_scan


def test_columns_named_like_results_stay(spark):
    good = "the river runs past the old mill and under two stone bridges {}"
    docs = spark.createDataFrame([(i, good.format(i), "en", "web", "mine", 7, None) for i in range(4)], "doc_id long, text string, lang string, source string, quality string, label int, report string")
    kept = quality_rules.drop_bad_texts(docs)
    assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(docs.collect())
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    assert quality_model.labelled_texts(docs, labels).count() == 4
    items = spark.createDataFrame([("q", "never found")], "item_id string, text string")
    assert leak_scan.drop_leaked(docs, items).columns == docs.columns


def test_short_benchmark_items_drop_no_document(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"yes indeed {i}") for i in range(3)] + [(2, f"so {passage} it is")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "yes"), ("b", "indeed"), ("c", passage)], "item_id string, text string")
    assert [row["doc_id"] for row in leak_scan.drop_leaked(docs, items).collect()] == [1, 1, 1]


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_a_benchmark_in_blocks_gives_the_same_report(spark, block_bytes):
    chooser = random.Random(4)
    say = lambda n: " ".join(f"w{chooser.randrange(40)}" for _ in range(n))
    items = [(str(i), say(chooser.choice([1, 3, 12, 30]))) for i in range(20)]
    texts = [say(40) + ". " + chooser.choice(items)[1].upper() + " " + chooser.choice(items)[1] for _ in range(15)] + [None, ""]
    rows = [*enumerate(texts), (0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = leak_scan.with_leak_report(docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes).collect()
    covered = lambda spans: sum(x["last"] - x["first"] + 1 for x in spans)
    got = sorted((row["doc_id"], row["report"]["n_words"], covered(row["report"]["spans"]), row["report"]["items"]) for row in found)
    assert got == sorted((doc, *plain.leaks(text, items)) for doc, text in rows)


def test_repeated_rows_and_places_of_licences(spark):
    notice = license_scan.NOTICES[1].text
    doubled = notice.replace("version 2 0", "version version 2 0 2 0")
    docs = spark.createDataFrame([(1, notice), (1, notice), (2, doubled), (3, " ".join(notice.split()[:9]) + " x " + " ".join(notice.split()[:9])), (4, None)], "doc_id long, text string")
    found = sorted((row["doc_id"], "apache-2.0" in row["labels"], row["score"] <= 1) for row in license_scan.license_labels(docs).collect())
    assert found == [(1, True, True), (1, True, True), (2, True, True), (3, False, True), (4, False, True)]


def test_mixed_shares_follow_the_weights(spark):
    docs = spark.createDataFrame([(i, "a b c d " * 50, "xy"[i % 2]) for i in range(40)], "doc_id long, text string, source string")
    shares = {row["doc_id"] % 2: row["target"] for row in mixing.mixed_shares(docs, weights=(1, 1), block_words=20).collect()}
    assert shares[0] == shares[1] == 4000


def test_secrets_of_a_long_text_take_time_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "character_pairs", lambda samples: [0.0] * len(secret_scan.ALPHABET) ** 2)
    # Made-up keys, none of which opens anything.
    keys = [f"{i:032x}" for i in range(8000)]
    took = []
    for count in (1000, 8000):
        docs = spark.createDataFrame([(1, " ".join(keys[:count]))], "doc_id long, text string")
        began = time.perf_counter()
        assert secret_scan.secret_report(docs, None).first()["n_hex"] == count
        took.append(time.perf_counter() - began)
    assert took[1] < 40 * max(took[0], 1)


def test_texts_of_megabytes_go_through_the_filters(spark, data_dir):
    chooser = random.Random(6)
    words = ["river", "mill", "stone", "bridge", "under", "past", "runs", "old"]
    long = "\n".join(" ".join(chooser.choice(words) + str(chooser.randrange(9999)) for _ in range(12)) for _ in range(30_000))
    docs = spark.createDataFrame([(1, long, "en", "web", len(long)), (2, "short", "en", "web", 5)], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
    assert [(row["doc_id"], row["text"] == long) for row in docs.collect()] == [(1, True)]
