"""Parsing raw XML documents into staged rows.

The documents below are made up for the test; they carry the quirks the second
feed promises: nested wrappers, quote styles, CDATA, entities, comments, repeated
elements, empty elements and a truncated upload.
"""

import datetime
from decimal import Decimal

import pytest

from salesmart.sources import documents
from salesmart.sources.files import NoInputFiles

TXNS = """<?xml version="1.0" encoding="UTF-8"?>
<txns>
  <!-- checked 1 <txn txnID="9" repID="1"></txn> -->
  <txn txnID="1001" repID="50190">
    <customer> <![CDATA[Tri & Co ]]></customer>
    <country>USA</country>
    <sale><date>05/25/2022</date><product>Vexa </product><qty>17</qty><total currency="USD">60.49</total></sale>
  </txn>
  <batch seq="2">
    <txn repID='r50127' txnID='1002'>
      <customer>A &amp; B</customer><customer>Second</customer>
      <country>Germany</country>
      <sale><date/><product>P</product><qty/><total currency="EUR"/></sale>
    </txn>
  </batch>
  <txn txnID="1003" repID="abc"><customer>X</customer><country>Japan</country><sale><date>2/30/2021</date><product>P</product><qty>2e3</qty><total currency="JPY">12</total></sale></txn>
  <txn txnID="1003" repID="abc"><customer>X</customer><country>Japan</country><sale><date>2/30/2021</date><product>P</product><qty>2e3</qty><total currency="JPY">12</total></sale></txn>
</txns>
"""

ROSTER = """<salesteam>
  <rep rID="r10"><name><first>Ana </first><sur>Lee</sur></name><territory>EMEA </territory><commission>0.1</commission></rep>
  <division name="x"><rep rID="r11"><name><first>Bo</first><sur>Kim</sur></name><territory>West</territory><commission/></rep></division>
  <rep rID="R12"><name><first>Cy</first><sur>Li</sur></name><territory>emea</territory><commission>12%</commission></rep>
</salesteam>
"""

LANDED = datetime.datetime(2023, 1, 1)


def _docs(spark, rows):
    return spark.createDataFrame(
        [(name, body, LANDED) for name, body in rows], "file_name string, body string, landed_at timestamp"
    )


def test_scan_txns_reads_every_element_with_exact_text(spark):
    docs = _docs(spark, [("pharmaSalesTxn-2022-05-a.xml", TXNS), ("stockLevels-1.xml", "<stock/>")])
    rows = documents.scan_txns(docs).orderBy("txnID").collect()
    assert len(rows) == 4
    first = rows[0]
    assert first.customer == " Tri & Co "
    assert first.product == "Vexa "
    assert (first.txnID, first.repID, first.qty, first.total) == (1001, 50190, 17, Decimal("60.49"))
    assert first.saleDate == datetime.date(2022, 5, 25)
    second = rows[1]
    assert (second.repID, second.customer, second.currency) == (50127, "A & B", "EUR")
    assert second.saleDate is None and second.qty is None and second.total is None
    assert rows[2] == rows[3]
    assert (rows[2].repID, rows[2].qty, rows[2].saleDate) == (None, 2000, None)
    assert {r.sourceFile for r in rows} == {"pharmaSalesTxn-2022-05-a.xml"}


def test_element_count_matches_scan(spark):
    docs = _docs(spark, [("pharmaSalesTxn-a.xml", TXNS), ("pharmaSalesTxn-b.xml", "<txns/>"),
                         ("pharmaSalesTxn-c.xml.part", "<txns><txn")])
    counts = {r.sourceFile: r.txnElements for r in documents.count_txn_elements(docs).collect()}
    assert counts == {"pharmaSalesTxn-a.xml": 4, "pharmaSalesTxn-b.xml": 0}
    assert documents.scan_txns(docs).count() == sum(counts.values())


def test_malformed_matching_document_fails(spark):
    docs = _docs(spark, [("pharmaSalesTxn-bad.xml", "<txns><txn txnID='1'><customer>A</cus")])
    with pytest.raises(Exception):
        documents.scan_txns(docs).collect()


def test_scan_reps_takes_first_roster_at_any_depth(spark):
    docs = _docs(spark, [("pharmaReps-F24.xml", ROSTER), ("pharmaReps-G24-draft.xml", "<salesteam/>"),
                         ("teamDirectory.xml", "<x/>")])
    rows = documents.scan_reps(docs).collect()
    assert [(r.rID, r.firstName, r.territory, r.commission) for r in rows] == [
        (10, "Ana ", "EMEA ", 0.1), (11, "Bo", "West", None), (None, "Cy", "emea", None)
    ]


def test_scan_reps_fails_without_roster(spark):
    with pytest.raises(Exception):
        documents.scan_reps(_docs(spark, [("teamDirectory.xml", "<x/>")])).collect()


def test_folder_read_opens_only_matching_files_with_plain_names(spark, tmp_path):
    for name, body in (("pharmaSalesTxn-2022 a+b.xml", TXNS), ("pharmaSalesTxn-x.xml.part", "<txns><tx"),
                       ("stockLevels-1.xml", "<stock/>")):
        (tmp_path / name).write_text(body, encoding="utf-8")
    docs = documents.read_xml_folder(spark, str(tmp_path), "*pharmaSalesTxn*.xml")
    assert [r.file_name for r in docs.collect()] == ["pharmaSalesTxn-2022 a+b.xml"]
    assert documents.scan_txns(docs).count() == 4


def _txn(customer, close="</txn>", attributes=""):
    """One made-up sale."""
    sale = "<country>USA</country><sale><date>1/2/2022</date><product>P</product><qty>1</qty><total currency='USD'>2</total></sale>"
    return f'<txn txnID="1" repID="5"{attributes}><customer>{customer}</customer>{sale}{close}'


@pytest.mark.parametrize(
    "body, customers",
    [
        (_txn("A", "</txn >") + _txn("B"), ["A", "B"]),
        ('<txn note="a>b"/>' + _txn("B"), [None, "B"]),
        (_txn("A", attributes=" note='x > y/'") + _txn("B"), ["A", "B"]),
        (_txn("<![CDATA[A <!-- x --> B]]>"), ["A <!-- x --> B"]),
        (_txn("<![CDATA[</txn>]]>") + _txn("B"), ["</txn>", "B"]),
        ("<txn-batch>" + _txn("A") + "</txn-batch>", ["A"]),
        ("<!-- " + _txn("gone") + " -->" + _txn("A"), ["A"]),
    ],
)
def test_every_element_is_found_whatever_its_spelling(spark, body, customers):
    docs = _docs(spark, [("pharmaSalesTxn-x.xml", f"\ufeff<txns>{body}</txns>")])
    assert [row["customer"] for row in documents.scan_txns(docs).collect()] == customers


def test_elements_that_cannot_be_told_apart_fail(spark):
    docs = _docs(spark, [("pharmaSalesTxn-x.xml", f"<txns>{_txn('A', _txn('inner') + '</txn>')}</txns>")])
    with pytest.raises(Exception, match="cannot be told apart"):
        documents.scan_txns(docs).collect()


def test_no_transaction_file_fails(spark):
    with pytest.raises(NoInputFiles):
        documents.scan_txns(_docs(spark, [("stockLevels-1.xml", "<stock/>")]))


def test_entities_that_a_document_declares_are_decoded(spark):
    declared = """<?xml version="1.0"?>
<!-- <!ENTITY firm "no"> --><!DOCTYPE txns [
  <!ENTITY firm "Tri &amp; Co">
  <!ENTITY full '&firm; Ltd.'>
]>
"""
    body = declared + f"<txns>{_txn('&full;')}{_txn('<![CDATA[&full;]]>')}{_txn('&lt;&#65;')}</txns>"
    found = documents.scan_txns(_docs(spark, [("pharmaSalesTxn-1.xml", body)]))
    assert sorted(row["customer"] for row in found.collect()) == ["&full;", "<A", "Tri & Co Ltd."]
