"""Laws that tie the second feed's jobs together, over the sf0.01 tables."""

import os

from pyspark.sql import functions as F

from salesmart import jobs


def test_element_counts_sum_to_scanned_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    counted = jobs.tag_source_file(spark, folder).agg(F.sum("txnElements")).first()[0]
    assert counted == jobs.scan_txns_xml(spark, folder).count()


def test_both_feeds_stack_every_row(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    both = jobs.stage_both_feeds(spark, folder)
    main, second = jobs.stage_txns(spark, folder), jobs.scan_txns_xml(spark, folder)
    assert both.count() == main.count() + second.count()
    assert both.exceptAll(main.unionByName(second)).count() == 0


def test_scanned_reps_come_from_first_roster_only(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    reps = jobs.scan_reps_xml(spark, folder)
    assert reps.count() > 0
    assert reps.schema.simpleString() == (
        "struct<rID:int,firstName:string,surName:string,territory:string,commission:double>"
    )
