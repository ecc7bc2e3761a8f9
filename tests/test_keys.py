"""Dense generated keys equal a brute-force numbering."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.keys import distinct_with_ids, with_dense_ids
from salesmart.session import shuffles_for


def test_distinct_ids_equal_row_number_over_sorted_distinct(spark):
    rng = random.Random(7)
    # Repeated keys, nulls and one hot value holding a third of the rows.
    values = [(rng.choice(["a", "b", "B", " a", None, "é"]), rng.randint(0, 5)) for _ in range(3000)]
    values += [("hot", 1)] * 1500
    df = spark.createDataFrame(values, "k string, n int").repartition(7)
    keyed = distinct_with_ids(df, ["k", "n"], "id")
    brute = df.distinct().withColumn(
        "id", F.row_number().over(Window.orderBy(F.col("k").asc_nulls_first(), F.col("n").asc_nulls_first()))
    )
    assert keyed.rows == brute.count()
    assert sorted(keyed.df.collect()) == sorted(brute.select("id", "k", "n").collect())


def test_dense_ids_are_one_to_n_with_duplicates_kept(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(1000)], "g int").repartition(5)
    keyed = with_dense_ids(df.withColumn("t", F.monotonically_increasing_id()), ["g"], "id", tiebreak=["t"])
    ids = sorted(r.id for r in keyed.df.collect())
    assert ids == list(range(1, 1001))
    # Rows equal on the order get consecutive ids, in order of g.
    firsts = keyed.df.groupBy("g").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("g").collect()
    assert [(r.lo, r.hi) for r in firsts] == [(1, 334), (335, 667), (668, 1000)]


def test_sizes_are_only_measured_for_lookups(spark):
    df = spark.createDataFrame([("b",), ("a",)], "v string")
    assert with_dense_ids(df, ["v"], "id").value_bytes == 2
    unmeasured = with_dense_ids(df, ["v"], "id", measure=False)
    assert unmeasured.value_bytes is None and unmeasured.rows == 2
    assert sorted(tuple(r) for r in unmeasured.df.collect()) == [(1, "a"), (2, "b")]


def test_shuffles_of_a_load_grow_with_its_rows(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with shuffles_for(spark, 40_000_001):
        assert spark.conf.get(key) == "41"
    assert spark.conf.get(key) == before
    with shuffles_for(spark, 10):
        assert spark.conf.get(key) == before


def test_loads_read_files_in_parts_that_fit_a_task(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    with shuffles_for(spark, 10):
        assert spark.conf.get(key) == "16m"
    assert spark.conf.get(key) == before
