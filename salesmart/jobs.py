"""Runnable jobs over a folder of input tables, one per warehouse question.

Each job takes a session and the folder holding ``roster_rows`` and ``txn_rows``
(see ``salesmart.sources.tables``), runs the main feed through staging and the
builders it needs, and returns a lazy DataFrame. Parameters keep the defaults of
the original reports and can be overridden by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime
import hashlib
import os

from salesmart.operators import inspect, quality
from salesmart.plans import analytics, customers, forecast, loads, normalize, quarantine, reconcile, rep_history, reports, revenue, spellings, star, star_sql, suggestions
from salesmart.schema import NORMALIZED
from salesmart.sources import documents, files, rows, store, tables


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return rows.stage_txns(tables.txn_rows(spark, folder))


def _reps(spark: SparkSession, folder: str) -> DataFrame:
    return rows.build_reps(tables.roster_rows(spark, folder))


def _measures(spark: SparkSession, folder: str) -> DataFrame:
    matched = star.matched_sales(_staged(spark, folder), _reps(spark, folder))
    return analytics.sale_measures(matched)


# Staging and file selection


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.discover_files(tables.roster_rows(spark, folder), tables.txn_rows(spark, folder))


def stage_txns(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder)


def build_reps(spark: SparkSession, folder: str) -> DataFrame:
    return _reps(spark, folder)


def warehouse_for(spark: SparkSession, folder: str) -> str:
    """The warehouse folder of the tables loaded from one input folder."""
    tag = hashlib.sha1(os.path.abspath(folder).encode("utf-8")).hexdigest()[:12]
    return store.warehouse_root(spark, f"{os.path.basename(os.path.normpath(folder))}-{tag}")


# Second feed: raw XML documents


def scan_reps_xml(spark: SparkSession, folder: str) -> DataFrame:
    return documents.scan_reps(tables.roster_files(spark, folder))


def scan_txns_xml(spark: SparkSession, folder: str) -> DataFrame:
    return documents.scan_txns(tables.txn_files(spark, folder))


def tag_source_file(spark: SparkSession, folder: str) -> DataFrame:
    return documents.count_txn_elements(tables.txn_files(spark, folder))


def stage_both_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder).unionByName(scan_txns_xml(spark, folder))


# Normalised layer


def build_customers(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.build_customers(_staged(spark, folder)).df


def build_products(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.build_products(_staged(spark, folder)).df


def build_currencies(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.build_currencies(_staged(spark, folder)).df


def build_sources(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.build_sources(_staged(spark, folder)).df


def build_sales(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.build_sales(_staged(spark, folder)).df


def build_sales_name_join(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.build_sales_name_join(_staged(spark, folder)).df


# Star layer


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star.build_dim_date(_staged(spark, folder)).df


def build_dim_region(spark: SparkSession, folder: str) -> DataFrame:
    return star.build_dim_region(_reps(spark, folder)).df


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return star.build_dim_product(normalize.build_products(_staged(spark, folder))).df


def build_dim_rep(spark: SparkSession, folder: str) -> DataFrame:
    return star.build_dim_rep(_reps(spark, folder))


def build_sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    staged, reps = _staged(spark, folder), _reps(spark, folder)
    matched = star.matched_totals(staged, reps)
    return star.build_sales_facts(
        matched, star.build_dim_date(staged), star.build_dim_region(reps)
    ).df


def build_rep_facts(spark: SparkSession, folder: str) -> DataFrame:
    staged, reps = _staged(spark, folder), _reps(spark, folder)
    matched = star.matched_totals(staged, reps)
    return star.build_rep_facts(
        matched, star.build_dim_date(staged), normalize.build_products(staged)
    ).df


def rep_facts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue, units and sale count per rep, summed from the rep facts."""
    staged, reps = _staged(spark, folder), _reps(spark, folder)
    matched = star.matched_totals(staged, reps)
    dim_date = star.build_dim_date(staged)
    facts = star.build_rep_facts(matched, dim_date, normalize.build_products(staged))
    return star.rep_facts_by_year(facts.df, dim_date)


def query_tables(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top k reps per year asked as SQL text over the star tables built from the folder."""
    staged, reps = _staged(spark, folder), _reps(spark, folder)
    matched = star.matched_totals(staged, reps)
    dim_date = star.build_dim_date(staged)
    facts = star.build_rep_facts(matched, dim_date, normalize.build_products(staged))
    tables = {"dimDate": dim_date.df, "dimRep": star.build_dim_rep(reps), "rep_facts": facts.df}
    return star_sql.top_reps_by_year(spark, tables, k)


# Stored tables


def load_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and write the six normalised tables; returns the stored sales."""
    return loads.load_normalized(_staged(spark, folder), _reps(spark, folder), warehouse_for(spark, folder))


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first load, then build, validate and write the star; returns rep facts."""
    root = warehouse_for(spark, folder)
    loads.load_normalized(_staged(spark, folder), _reps(spark, folder), root)
    return loads.load_star(spark, root)


def star_reports(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Load the star, then answer the three yearly reports from its stored tables.

    ``report`` says which report a row belongs to: 'reps', 'regions' or 'quarters'.
    """
    load_star(spark, folder)
    by_rep, by_region = loads.star_measures(spark, warehouse_for(spark, folder))
    reports_of = {
        "reps": analytics.top_reps_per_year(by_rep, k),
        "regions": analytics.sales_by_year_region(by_region),
        "quarters": analytics.sales_by_year_quarter(by_region),
    }
    first, *others = (df.select(F.lit(name).alias("report"), "*") for name, df in reports_of.items())
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    columns = {
        "report": "string", "year": "int", "quarter": "int", "territory": "string", "rID": "int", "firstName": "string",
        "surName": "string", "totalSales": "decimal(28,2)", "totalUnits": "bigint", "totalTxns": "bigint",
    }
    missing = {name: F.lit(None) for name in columns if name not in first.columns}
    return first.withColumns(missing).select(*(F.col(name).cast(kind).alias(name) for name, kind in columns.items()))


def quarantine_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Store the good sales, set the bad rows aside with their bad fields; returns those."""
    return quarantine.load_with_quarantine(tables.txn_rows(spark, folder), _reps(spark, folder), warehouse_for(spark, folder))


def unify_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return spellings.unify_spellings(_staged(spark, folder), _reps(spark, folder), warehouse_for(spark, folder))


def load_rep_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of the second feed's reps, with the sales made under each."""
    sales = scan_txns_xml(spark, folder)
    return rep_history.load_rep_history(tables.roster_files(spark, folder), sales, warehouse_for(spark, folder))


def refresh_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored reps table with the current roster; returns it as stored."""
    path = store.table_location(warehouse_for(spark, folder), "normalized", "reps")
    return store.refresh_table(_reps(spark, folder), NORMALIZED["reps"], path)


# Analytical queries


def top_reps_per_year(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return analytics.top_reps_per_year(_measures(spark, folder), k)


def sales_by_year_region(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_year_region(_measures(spark, folder))


def sales_by_year_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_year_quarter(_measures(spark, folder))


def quarterly_sales_in_year(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    return analytics.quarterly_sales_in_year(_measures(spark, folder), year)


def region_sales_in_year(
    spark: SparkSession, folder: str, year: int = 2022, territory: str = "EMEA"
) -> DataFrame:
    return analytics.region_sales_in_year(_measures(spark, folder), year, territory)


def product_quarterly_sales(
    spark: SparkSession, folder: str, year: int = 2021, product: str = "Vexaprolin"
) -> DataFrame:
    return analytics.product_quarterly_sales(_measures(spark, folder), year, product)


def best_rep_in_year(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    return analytics.best_rep_in_year(_measures(spark, folder), year)


def revenue_by_year_region(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_by_year_region(_measures(spark, folder))


def rep_ranks_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rep_ranks_by_measure(_measures(spark, folder))


def consistent_top_reps(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return analytics.consistent_top_reps(_measures(spark, folder), k)


def rep_yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rep_yearly_growth(_measures(spark, folder))


def region_yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.region_yearly_growth(_measures(spark, folder))


def quarter_across_years(spark: SparkSession, folder: str, years: int = 1) -> DataFrame:
    by_quarter = analytics.sales_by_year_quarter(_measures(spark, folder))
    return analytics.quarter_across_years(by_quarter, years)


def peak_quarters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_quarters(analytics.sales_by_year_quarter(_measures(spark, folder)))


def forecast_product_units(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    return forecast.forecast_units(_staged(spark, folder), year)


def commission_statement(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.commission_statement(_staged(spark, folder), _reps(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_retention(_staged(spark, folder))


def shared_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.shared_customers(_staged(spark, folder), scan_txns_xml(spark, folder))


def explain_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.explain_revenue_change(_staged(spark, folder))


def revenue_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_completeness(tables.txn_rows(spark, folder))


def suggest_products(spark: SparkSession, folder: str, day: str = "2024-01-01", k: int = 5) -> DataFrame:
    return suggestions.suggest_products(_staged(spark, folder), datetime.date.fromisoformat(day), k)


# Report datasets


def region_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_chart_series(analytics.sales_by_year_region(_measures(spark, folder)))


def quarter_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarter_chart_series(analytics.sales_by_year_quarter(_measures(spark, folder)))


def sales_report(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top reps per year, sales by year and region and by year and quarter, with charts."""
    measures = _measures(spark, folder)
    return reports.sales_report(
        analytics.top_reps_per_year(measures, k),
        analytics.sales_by_year_region(measures),
        analytics.sales_by_year_quarter(measures),
    )


# Data quality


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(rows.all_roster_reps(tables.roster_rows(spark, folder)), ["rID"])


def check_positive(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_positive(_staged(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_rep_references(_staged(spark, folder), _reps(spark, folder))


def check_column_limits(spark: SparkSession, folder: str) -> DataFrame:
    products = normalize.build_products(_staged(spark, folder))
    return quality.check_star_text_limits(products.df, _reps(spark, folder))


def delete_set_null(spark: SparkSession, folder: str, divisor: int = 10) -> DataFrame:
    """Store the reps without those divisible by ``divisor``, and all sales, theirs without a rep."""
    staged, reps = _staged(spark, folder), _reps(spark, folder)
    sales = normalize.build_sales(staged).df
    deleted = reps.where(F.col("rID") % divisor == 0).select("rID")
    reps_after, sales_after = quality.delete_reps_set_null(reps, sales, deleted)
    stored = {"reps": (reps_after, NORMALIZED["reps"]), "sales": (sales_after, NORMALIZED["sales"])}
    locations = store.refresh_tables(stored, warehouse_for(spark, folder), "reps_deleted")
    return store.read_stored(spark, NORMALIZED["sales"], locations["sales"])


def audit_source_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_source_files(_staged(spark, folder))


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.reconcile_layers(_staged(spark, folder), _reps(spark, folder))


# Inspection


def preview_table(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return inspect.preview_table(_reps(spark, folder), ["rID"], n)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.normalized_row_counts(_staged(spark, folder), _reps(spark, folder))


def describe_tables(spark: SparkSession, folder: str) -> DataFrame:
    staged, reps = _staged(spark, folder), _reps(spark, folder)
    lookups = normalize.build_lookups(staged)
    built = {
        "reps": reps,
        "customers": lookups.customers.df,
        "products": lookups.products.df,
        "currencies": lookups.currencies.df,
        "sources": lookups.sources.df,
        "sales": normalize.build_sales(staged, lookups).df,
    }
    return inspect.describe_normalized(spark, built)


def sales_with_rep_names(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    staged, reps = _staged(spark, folder), _reps(spark, folder)
    matched = staged.join(reps.select("rID"), F.col("repID") == F.col("rID"), "left_semi")
    return inspect.sales_with_rep_names(normalize.first_sales(staged, matched, n), reps, n)


def sales_in_date_range(
    spark: SparkSession,
    folder: str,
    lo: str = "2022-01-01",
    hi: str = "2022-03-31",
    n: int = 10,
) -> DataFrame:
    staged = _staged(spark, folder)
    dated = staged.where(F.col("saleDate").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    return inspect.sales_in_date_range(normalize.first_sales(staged, dated, n), lo, hi, n)
