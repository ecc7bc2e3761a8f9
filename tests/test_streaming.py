"""Streaming ingest and streaming rep facts: restarts neither lose nor repeat files.

All documents and rows are made up for the test.
"""

import datetime
import json
import os
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart.sources import documents, files
from salesmart.streaming import ingest, rep_facts


def _doc(n, rep="1"):
    items = "".join(
        f'<txn txnID="{1000 + i}" repID="{rep}"><customer>C{i}</customer><country>USA</country>'
        f'<sale><date>1/{i + 1}/2022</date><product>P</product><qty>{i + 1}</qty>'
        f'<total currency="USD">{i}.50</total></sale></txn>'
        for i in range(n)
    )
    return f"<txns><batch>{items}</batch></txns>"


def _land(folder, name, body, when):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write(body)
    stamp = when.timestamp()
    os.utime(path, (stamp, stamp))


def test_ingest_resumes_without_loss_or_repeats(spark, folder):
    inbox, table, ck = (os.path.join(folder, x) for x in ("inbox", "table", "ck"))
    os.makedirs(inbox)
    t0 = datetime.datetime(2023, 1, 1)
    first = [("pharmaSalesTxn-2022-01-a.xml", _doc(3)), ("pharmaSalesTxn-2022-02-b.xml", _doc(2))]
    later = [("pharmaSalesTxn-2021-11-late.xml", _doc(4)), ("pharmaSalesTxn-2022-02-b.xml.part", "<txns><tx"),
             ("stockLevels-1.xml", "<stock/>")]
    for i, (name, body) in enumerate(first):
        _land(inbox, name, body, t0 + datetime.timedelta(days=i))
    ingest.start_txn_ingest(spark, inbox, table, ck).awaitTermination()
    for i, (name, body) in enumerate(later):
        _land(inbox, name, body, t0 + datetime.timedelta(days=10 + i))
    # A restart over the same checkpoint takes only the new files.
    ingest.start_txn_ingest(spark, inbox, table, ck).awaitTermination()
    ingest.start_txn_ingest(spark, inbox, table, ck).awaitTermination()
    got = Counter(tuple(r) for r in ingest.read_ingested(spark, table).collect())
    docs = spark.createDataFrame(
        [(n, b, t0) for n, b in first + later], "file_name string, body string, landed_at timestamp"
    )
    want = Counter(tuple(r) for r in documents.scan_txns(docs).collect())
    assert got == want
    assert sum(got.values()) == 9


def _taken(checkpoint):
    """Names of the files that each batch of a stream took, by the log of its file source."""
    log = os.path.join(checkpoint, "sources", "0")
    batches = []
    for name in sorted((x for x in os.listdir(log) if x.isdigit()), key=int):
        with open(os.path.join(log, name), encoding="utf-8") as lines:
            batches.append([os.path.basename(json.loads(x)["path"]) for x in lines if x.startswith("{")])
    return batches


def test_a_backlog_of_small_documents_is_taken_in_one_batch(spark, folder):
    inbox, table, ck = (os.path.join(folder, x) for x in ("inbox", "table", "ck"))
    os.makedirs(inbox)
    names = [f"pharmaSalesTxn-{i}.xml" for i in range(6)]
    for i, name in enumerate(names):
        _land(inbox, name, _doc(i + 1), datetime.datetime(2023, 1, 9 - i))
    ingest.start_txn_ingest(spark, inbox, table, ck).awaitTermination()
    assert [sorted(x) for x in _taken(ck)] == [names]
    assert ingest.read_ingested(spark, table).count() == 21


def test_batches_by_size_follow_landing_order(spark, folder, monkeypatch):
    inbox, table, ck = (os.path.join(folder, x) for x in ("inbox", "table", "ck"))
    os.makedirs(inbox)
    for i in range(4):
        _land(inbox, f"pharmaSalesTxn-{i}.xml", _doc(2), datetime.datetime(2023, 1, 9 - i))
    two = 2 * len(_doc(2)) + 1
    monkeypatch.setattr(ingest, "batch_limit", lambda n: files.batch_limit(n, two))
    ingest.start_txn_ingest(spark, inbox, table, ck).awaitTermination()
    assert [sorted(x) for x in _taken(ck)] == [["pharmaSalesTxn-2.xml", "pharmaSalesTxn-3.xml"],
                                              ["pharmaSalesTxn-0.xml", "pharmaSalesTxn-1.xml"]]
    assert ingest.read_ingested(spark, table).count() == 8


TXN_COLUMNS = ["file_name", "txn_id", "rep_id", "customer", "country", "sale_date", "product", "qty", "total",
               "currency", "landed_at"]


def _row_file(folder, name, rows, when):
    pdf = pd.DataFrame([(name, *r, when) for r in rows], columns=TXN_COLUMNS)
    pdf["landed_at"] = pdf["landed_at"].astype("datetime64[us]")
    path = os.path.join(folder, name + ".parquet")
    pdf.to_parquet(path, index=False)
    os.utime(path, (when.timestamp(), when.timestamp()))


def test_rep_facts_update_groups_when_late_files_arrive(spark, folder):
    landing, table, ck = (os.path.join(folder, x) for x in ("landing", "table", "ck"))
    os.makedirs(landing)
    reps = spark.createDataFrame([(1, "A", "B", "EMEA", 0.1), (2, "C", "D", "West", None), (2, "C", "D", "West", None)],
                                 "rID int, firstName string, surName string, territory string, commission double")
    t0 = datetime.datetime(2023, 1, 1)
    jan = [("1001", "1", "X", "USA", "1/5/2022", "P", "2", "10.00", "USD"),
           ("1002", "r2", "X", "USA", "1/5/2022", "P", None, None, "USD"),
           ("1003", "abc", "X", "USA", "1/5/2022", "P", "1", "1", "USD")]
    _row_file(landing, "pharmaSalesTxn-2022-01-a.xml", jan, t0)
    rep_facts.start_rep_facts(spark, landing, reps, table, ck).awaitTermination()
    late = [("1001", "1", "Y", "USA", "1/5/2022", "P", "3", "5.25", "USD"),
            ("1002", "1", "Y", "USA", "3/1/2022", "P", "1", "1.00", "USD")]
    _row_file(landing, "pharmaSalesTxn-2022-03-late.xml", late, t0 + datetime.timedelta(days=60))
    _row_file(landing, "pharmaSalesTxn-2022-03-x.xml.part", late, t0 + datetime.timedelta(days=61))
    rep_facts.start_rep_facts(spark, landing, reps, table, ck).awaitTermination()
    got = {(r.saleDate, r.rID, r.productName): (r.totalSales, r.totalUnits, r.totalTxns)
           for r in rep_facts.read_rep_facts(spark, table).collect()}
    assert got == {
        (datetime.date(2022, 1, 5), 1, "P"): (Decimal("15.25"), 5, 2),
        (datetime.date(2022, 1, 5), 2, "P"): (None, None, 2),
        (datetime.date(2022, 3, 1), 1, "P"): (Decimal("1.00"), 1, 1),
    }
    assert rep_facts.read_rep_facts(spark, table).groupBy(*rep_facts.KEYS).count().where(F.col("count") > 1).count() == 0


def test_a_backlog_of_small_row_files_is_merged_once(spark, folder):
    landing, table, ck = (os.path.join(folder, x) for x in ("landing", "table", "ck"))
    os.makedirs(landing)
    reps = spark.createDataFrame([(1, "A", "B", "EMEA", 0.1)],
                                 "rID int, firstName string, surName string, territory string, commission double")
    sale = ("1001", "1", "X", "USA", "1/5/2022", "P", "2", "10.00", "USD")
    for i in range(5):
        _row_file(landing, f"pharmaSalesTxn-{i}.xml", [sale], datetime.datetime(2023, 1, 1 + i))
    rep_facts.start_rep_facts(spark, landing, reps, table, ck).awaitTermination()
    assert [len(x) for x in _taken(ck)] == [5]
    assert _facts(spark, table) == Counter([(datetime.date(2022, 1, 5), 1, "P", Decimal("50.00"), 10, 5)])


def _facts(spark, table):
    return Counter(tuple(r) for r in rep_facts.read_rep_facts(spark, table).collect())


def test_increments_add_up_and_a_replayed_batch_adds_nothing(spark, folder):
    table = os.path.join(folder, "facts")
    rep_facts.ensure_table(spark, table)
    schema = rep_facts.REP_FACTS_STREAM
    first = spark.createDataFrame([
        (datetime.date(2022, 1, 5), 1, "P", Decimal("10.00"), 2, 1),
        (datetime.date(2022, 2, 1), 1, None, None, None, 1),
        (None, 2, "Q", Decimal("1.00"), 1, 1),
    ], schema)
    rep_facts.add_increments(first, table, 0)
    # A later batch adds to two groups and starts a new one.
    second = spark.createDataFrame([
        (datetime.date(2022, 1, 5), 1, "P", Decimal("2.00"), 1, 1),
        (datetime.date(2022, 2, 1), 1, None, None, None, 2),
        (datetime.date(2022, 2, 1), 1, "P", None, 4, 1),
    ], schema)
    rep_facts.add_increments(second, table, 1)
    once = _facts(spark, table)
    assert once == Counter([
        (datetime.date(2022, 1, 5), 1, "P", Decimal("12.00"), 3, 2),
        (datetime.date(2022, 2, 1), 1, None, None, None, 3),
        (datetime.date(2022, 2, 1), 1, "P", None, 4, 1),
        (None, 2, "Q", Decimal("1.00"), 1, 1),
    ])
    # The same batch replayed after a failure changes nothing.
    rep_facts.add_increments(second, table, 1)
    assert _facts(spark, table) == once


def test_replay_after_a_partial_rewrite_completes_the_other_months(spark, folder):
    table = os.path.join(folder, "facts")
    rep_facts.ensure_table(spark, table)
    schema = rep_facts.REP_FACTS_STREAM
    jan, feb = datetime.date(2022, 1, 5), datetime.date(2022, 2, 1)
    rep_facts.add_increments(spark.createDataFrame([(jan, 1, "P", Decimal("1.00"), 1, 1),
                                                    (feb, 1, "P", Decimal("1.00"), 1, 1)], schema), table, 0)
    batch = spark.createDataFrame([(jan, 1, "P", Decimal("5.00"), 5, 1), (feb, 1, "P", Decimal("7.00"), 7, 1)], schema)
    # A failure after January was rewritten and before February was: January holds batch 1.
    rep_facts.add_increments(batch.where(F.col("saleDate") == jan), table, 1)
    rep_facts.add_increments(batch, table, 1)
    assert _facts(spark, table) == Counter([(jan, 1, "P", Decimal("6.00"), 6, 2), (feb, 1, "P", Decimal("8.00"), 8, 2)])


def test_files_older_than_the_newest_still_arrive(spark, folder):
    inbox, table, ck = (os.path.join(folder, x) for x in ("inbox", "table", "ck"))
    os.makedirs(inbox)
    newest = datetime.datetime(2023, 6, 1)
    _land(inbox, "pharmaSalesTxn-new.xml", _doc(1), newest)
    ingest.start_txn_ingest(spark, inbox, table, ck).awaitTermination()
    _land(inbox, "pharmaSalesTxn-old.xml", _doc(2), newest - datetime.timedelta(days=30))
    ingest.start_txn_ingest(spark, inbox, table, ck).awaitTermination()
    assert ingest.read_ingested(spark, table).count() == 3


def test_a_filled_table_refuses_a_new_checkpoint(spark, folder):
    table = os.path.join(folder, "facts")
    rep_facts.ensure_table(spark, table)
    rep_facts.check_checkpoint(spark, table, os.path.join(folder, "new"))
    row = (datetime.date(2022, 1, 2), 5, "P", Decimal("2.00"), 1, 1)
    rep_facts.add_increments(spark.createDataFrame([row], rep_facts.REP_FACTS_STREAM), table, 0)
    with pytest.raises(ValueError, match="another checkpoint"):
        rep_facts.check_checkpoint(spark, table, os.path.join(folder, "new"))
