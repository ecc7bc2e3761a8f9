"""Revenue explained and completed, spellings, rep history and suggestions on rows worked out by hand."""

import datetime
from collections import Counter
from decimal import Decimal as D

import pytest

from salesmart.plans.rep_history import load_rep_history, rep_versions
from salesmart.plans.revenue import explain_revenue_change, revenue_completeness
from salesmart.plans.spellings import unify_spellings
from salesmart.plans.suggestions import suggest_products
from salesmart.schema import  STAGED_TXNS
from salesmart.sources import rows

DEFAULTS = {"txnID": 1, "repID": 1, "customer": "Acme", "country": "USA", "product": "P", "qty": 1, "total": D("10"), "currency": "USD", "saleDate": None, "sourceFile": "f"}


def staged(spark, *sales):
    return spark.createDataFrame([tuple((DEFAULTS | sale).values()) for sale in sales], STAGED_TXNS)


def day(text):
    return datetime.date.fromisoformat(text)


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_change_in_revenue_by_volume_mix_and_price(spark):
    old, new = day("2021-05-05"), day("2022-01-01")
    sales = staged(
        spark,
        {"saleDate": old, "qty": 10, "total": D("20")}, {"saleDate": new, "qty": 6, "total": D("18")}, {"saleDate": new, "qty": 6, "total": D("18")},
        {"saleDate": old, "product": "gone", "qty": 10, "total": D("60")},
        {"saleDate": new, "product": None, "qty": 1, "total": D("7")},
        {"saleDate": new, "qty": 0}, {"saleDate": new, "qty": None}, {"saleDate": new, "total": None}, {"saleDate": None},
        {"saleDate": day("2024-01-01")},
    )
    # An average unit cost 80 / 20 = 4 in 2021.
    expected = {"P": (D("16"), 8, -4, 12), "gone": (D("-60"), -40, -20, 0), None: (D("7"), 4, 3, 0)}
    found = {row["product"]: row for row in explain_revenue_change(sales).collect()}
    assert found.keys() == expected.keys()
    for product, (change, *effects) in expected.items():
        assert found[product]["year"] == 2022 and found[product]["change"] == change
        assert found[product][3:] == pytest.approx(effects)


def test_revenue_fills_up_as_files_land(spark):
    schema = "file_name string, sale_date string, total string, landed_at timestamp_ntz"
    name, moment = "pharmaSalesTxn-1.xml", datetime.datetime
    txn_rows = spark.createDataFrame(
        [
            (name, "12/31/2021", "30", moment(2021, 12, 31, 23, 59)),
            (name, "12/1/2021", "junk", moment(2022, 1, 1)),
            (name, "12/1/2021", "10", moment(2022, 2, 1)),
            (name, "12/1/2021", "10", moment(2022, 2, 28)),
            (name, "3/1/2022", None, moment(2022, 2, 1)),
            (name, None, "5", moment(2022, 2, 1)),
            (name + ".part", "12/1/2021", "5", moment(2022, 2, 1)),
        ],
        schema,
    )
    december, march = day("2021-12-01"), day("2022-03-01")
    assert bag(revenue_completeness(txn_rows)) == Counter(
        [
            (december, 0, 1, D("30.00"), D("30.00"), 0.6),
            (december, 1, 1, D("0.00"), D("30.00"), 0.6),
            (december, 2, 2, D("20.00"), D("50.00"), 1.0),
            (march, -1, 1, D("0.00"), D("0.00"), None),
        ]
    )


def roster(*reps):
    each = "".join(f'<rep rID="{rid}"><name><first>A</first><sur>B</sur></name><territory>{place}</territory><commission>{rate}</commission></rep>' for rid, place, rate in reps)
    return f"<salesteam>{each}</salesteam>"


def test_sales_belong_to_the_version_of_their_day(spark, folder):
    moment = datetime.datetime
    files = [
        ("pharmaReps-1.xml", roster(("r1", "EMEA", 0.1), ("r2", "APAC", ""), ("", "x", 1), ("r3", "x", 1), ("r3", "y", 1)), moment(2022, 1, 1)),
        ("pharmaReps-2.xml", roster(("r1", "EMEA", 0.1), ("r2", "APAC", "")), moment(2022, 2, 1)),
        ("pharmaReps-3.xml", roster(("r1", "early", 0.1), ("r2", "LATAM", 0.2)), moment(2022, 3, 1, 8)),
        ("pharmaReps-4.xml", roster(("r1", "US", 0.1), ("r2", "a", 1), ("r2", "b", 1)), moment(2022, 3, 1, 9)),
        ("pharmaReps-5.xml", roster(("r1", "EMEA", 0.1)), moment(2022, 4, 1)),
        ("directory.xml", "not a roster", moment(2022, 5, 1)),
    ]
    docs = spark.createDataFrame(files, "file_name string, body string, landed_at timestamp_ntz")
    sales = staged(
        spark,
        {"saleDate": day("2020-01-01")}, {"saleDate": day("2022-02-28")}, {"saleDate": day("2022-03-01"), "total": None},
        {"saleDate": None}, {"saleDate": day("2022-03-01"), "repID": 3}, {"saleDate": day("2022-03-01"), "repID": None},
        {"saleDate": day("2022-03-01"), "repID": 2, "total": D("1.50")},
    )
    expected = [
        (1, day("2022-01-01"), day("2022-02-28"), "A", "B", "EMEA", 0.1, D("20.00"), 2),
        (1, day("2022-03-01"), day("2022-03-31"), "A", "B", "US", 0.1, None, 1),
        (1, day("2022-04-01"), None, "A", "B", "EMEA", 0.1, None, 0),
        (2, day("2022-01-01"), day("2022-02-28"), "A", "B", "APAC", None, None, 0),
        (2, day("2022-03-01"), None, "A", "B", "LATAM", 0.2, D("1.50"), 1),
    ]
    for _ in range(2):
        assert bag(load_rep_history(docs, sales, folder)) == Counter(expected)
    assert rep_versions(docs.where("file_name = 'directory.xml'")).count() == 0


def test_suggestions_are_new_to_the_customer_and_blind_to_the_future(spark):
    start, before, long_ago = day("2024-01-01"), day("2023-12-31"), day("2020-01-01")
    # Demand: p 3 buyers, q 1 old and 1 recent, r 1 recent, s 1 old.
    bought = [("A", "p", before), ("A", "p", before), ("B", "p", before), (None, "t", before), ("C", "p", before), ("A", "q", long_ago), ("B", "q", before), ("C", "r", before), ("B", "s", long_ago)]
    sales = [{"customer": customer, "product": product, "saleDate": date, "country": None} for customer, product, date in bought]
    later = {"customer": "C", "product": "q", "country": None, "saleDate": start}
    expected = {("A", 1): "r", ("A", 2): "s", ("B", 1): "r", ("C", 1): "q", ("C", 2): "s"}
    for future in ([], [later, later | {"country": "USA"}, later | {"product": "new", "customer": "D"}]):
        found = suggest_products(staged(spark, *sales, *future), start, k=2).collect()
        assert {(row["customerName"], row["rank"]): row["product"] for row in found} == expected and len(found) == 5
        assert [row["product"] for row in found if row["bought"]] == (["q"] if future else [])


def test_suggestions_hit_as_often_as_the_best_sellers(spark, data_dir):
    sales = rows.stage_txns(spark.read.parquet(f"{data_dir}/sf0.01/txn_rows.parquet")).where("saleDate is not null and customer is not null and product is not null")
    earlier, later = {}, {}
    for row in sales.select("customer", "country", "product", "saleDate").distinct().collect():
        side = earlier if row["saleDate"] < day("2024-01-01") else later
        side.setdefault((row["customer"], row["country"]), set()).add(row["product"])
    buyers = Counter(product for own in earlier.values() for product in own)
    best = sorted(buyers, key=lambda product: (-buyers[product], product.encode()))
    hits = sum(product in later.get(customer, ()) for customer, own in earlier.items() for product in [x for x in best if x not in own][:5])
    found = suggest_products(sales, day("2024-01-01")).collect()
    assert len(found) == 5 * len(earlier)
    assert sum(row["bought"] for row in found) >= 0.9 * hits


def test_no_sales_give_no_rows(spark):
    none = spark.createDataFrame([], STAGED_TXNS)
    assert explain_revenue_change(none).collect() == []
    assert suggest_products(none, day("2024-01-01")).collect() == []
