"""Physical plans: scans read only what a job needs and aggregate before shuffling."""

import contextlib
import io
import os
import re

from salesmart import jobs
from salesmart.plans import normalize
from salesmart.sources import rows, tables


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_prunes_columns_pushes_filters_and_aggregates_partially(spark, data_dir):
    plan = plan_text(jobs.top_reps_per_year(spark, os.path.join(data_dir, "sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    txn_schema = next(s for s in schemas if "rep_id" in s)
    # The customer, country, product and currency text is never read.
    for unused in ("customer", "country", "product", "currency", "txn_id"):
        assert unused not in txn_schema
    # The chosen roster file reaches the scan as a literal.
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(file_name,pharmaReps", plan)
    # The small roster is broadcast; sales are summed before and after the shuffle.
    assert "BroadcastHashJoin" in plan
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, re.M)) >= 2
    # The top-k per year is limited inside each partition before the final window.
    assert "WindowGroupLimit" in plan


def test_sales_build_broadcasts_small_lookups(spark, data_dir):
    sales = jobs.build_sales(spark, os.path.join(data_dir, "sf0.001"))
    # After numbering, the plan reads the checkpointed rows; the lookups were joined
    # before it, so look at the rows the numbering took.
    staged = rows.stage_txns(tables.txn_rows(spark, os.path.join(data_dir, "sf0.001")))
    plan = plan_text(normalize.sales_rows(staged, normalize.build_lookups(staged)))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 4
    assert "SortMergeJoin" not in plan
    assert sales.count() == staged.count()


def test_fact_rollups_broadcast_dates_and_aggregate_partially(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for df in (jobs.rep_facts_by_year(spark, folder), jobs.query_tables(spark, folder)):
        plan = plan_text(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan
        assert len(re.findall(r"^\(\d+\) HashAggregate", plan, re.M)) >= 2
