"""Choosing input files by name, from rows and from a folder listing."""

import os

import pytest

from salesmart.sources import files


def test_roles_pick_first_roster_and_every_matching_txn_file(spark):
    rosters = spark.createDataFrame(
        [("pharmaReps-2024-draft.xml",), ("pharmaReps-2023.xml",), ("regionLeads.xml",)], "file_name string"
    )
    txns = spark.createDataFrame(
        [("pharmaSalesTxn-2022-04-a.xml",), ("pharmaSalesTxn-2022-05-b.xml.part",), ("PHARMASALESTXN-1.XML",),
         ("x-pharmaSalesTxn-1.xml",)],
        "file_name string",
    )
    roles = {r.file_name: r.role for r in files.file_roles(rosters, txns).collect()}
    assert roles == {
        "pharmaReps-2023.xml": "reps",
        "pharmaReps-2024-draft.xml": "ignored",
        "regionLeads.xml": "ignored",
        "pharmaSalesTxn-2022-04-a.xml": "txns",
        "pharmaSalesTxn-2022-05-b.xml.part": "ignored",
        "PHARMASALESTXN-1.XML": "ignored",
        "x-pharmaSalesTxn-1.xml": "txns",
    }


def test_no_roster_fails(spark):
    names = spark.createDataFrame([("pharmaSalesTxn-1.xml",)], "file_name string")
    with pytest.raises(files.NoInputFiles):
        files.file_roles(names.where("false"), names)


def test_folder_listing_uses_base_names(spark, folder):
    for name in ("pharmaReps-F24.xml", "pharmaSalesTxn-2022-01-a b+c.xml", "stockLevels-1.xml"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write("<x/>")
    roles = {r.file_name: r.role for r in files.discover_folder(spark, folder).collect()}
    assert roles == {
        "pharmaReps-F24.xml": "reps",
        "pharmaSalesTxn-2022-01-a b+c.xml": "txns",
        "stockLevels-1.xml": "ignored",
    }
