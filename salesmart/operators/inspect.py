"""Quick looks at loaded tables: previews, labelled row counts, column listings
and spot checks of the rep reference and the date handling.

Previews are top-n by key (``orderBy(...).limit(n)`` plans as a per-partition
top-n followed by a merge of n rows per partition), so they never sort a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import count_label
from salesmart.schema import NORMALIZED, TableSpec


def preview_table(df: DataFrame, key: list[str], n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest key, nulls first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in key]).limit(n)


def _count_row(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rowCount")).select(
        F.lit(name).alias("tableName"), "rowCount"
    )


def labelled_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: tableName, rowCount and 'Count of <table>: <n>'."""
    counts = reduce(DataFrame.unionByName, [_count_row(n, df) for n, df in tables.items()])
    return counts.withColumn("label", count_label("tableName", "rowCount"))


def normalized_row_counts(staged: DataFrame, reps: DataFrame) -> DataFrame:
    """Row counts the normalised tables get from these staged sales and reps.

    products, customers and sources count distinct values (a null counts as one
    value, as it becomes one lookup row); sales counts every staged row.
    """
    return labelled_counts(
        {
            "reps": reps,
            "products": staged.select("product").distinct(),
            "customers": staged.select("customer", "country").distinct(),
            "sales": staged,
            "sources": staged.select("sourceFile").distinct(),
        }
    )


def _key_label(spec: TableSpec, column: str) -> str | None:
    if column in spec.primary_key:
        return "PRIMARY KEY"
    if column in spec.foreign_keys:
        return "REFERENCES " + spec.foreign_keys[column]
    if column in spec.unique:
        return "UNIQUE"
    return None


def describe(spark: SparkSession, tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Column listing of tables: position, name, type, nullability and key role.

    Types and nullability come from the tables' own schemas; key roles from the
    declared table specs.
    """
    rows = []
    for name, df in tables.items():
        spec = specs[name]
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append(
                (name, pos, field.name, field.dataType.simpleString(), field.nullable, _key_label(spec, field.name))
            )
    return spark.createDataFrame(
        rows,
        "tableName string, position int, columnName string, dataType string, nullable boolean, keyRole string",
    )


def describe_normalized(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return describe(spark, tables, NORMALIZED)


def sales_with_rep_names(sales: DataFrame, reps: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sales with the smallest sID that name a rep, with the rep's name."""
    names = reps.select("rID", "firstName", "surName")
    joined = sales.join(names, sales["repID"] == names["rID"], "inner")
    return joined.select(*sales.columns, "firstName", "surName").orderBy("sID").limit(n)


def sales_in_date_range(sales: DataFrame, lo: str, hi: str, n: int = 10) -> DataFrame:
    """The ``n`` sales with the smallest sID dated within [lo, hi]."""
    dated = sales.where(F.col("saleDate").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    return dated.select("sID", "saleDate", "qty", "total", "cuID").orderBy("sID").limit(n)
