"""Queries over the stored star facts answer as they do over every matched sale."""

import os
from collections import Counter

from salesmart import jobs
from salesmart.plans import analytics


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_fact_rollup_by_year_equals_totals_counted_from_sales(spark, data_dir):
    for inputs in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, inputs)
        rolled = jobs.rep_facts_by_year(spark, folder)
        counted = analytics.rep_year_totals(jobs._measures(spark, folder)).drop("firstName", "surName")
        assert rolled.columns == counted.columns
        assert bag(rolled) == bag(counted)


def test_sql_text_over_star_views_equals_dataframe_query(spark, data_dir):
    for inputs in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, inputs)
        assert bag(jobs.query_tables(spark, folder, k=3)) == bag(jobs.top_reps_per_year(spark, folder, k=3))
