"""Rep facts kept current while main-feed transaction files arrive.

Arriving files hold element rows (the ``txn_rows`` columns). Each micro-batch is
staged with the batch casts, joined to the fixed reps table and aggregated per
(saleDate, rID, productName) into increments. The increments are added into a
Parquet table partitioned by sale month: only the months a batch touches are read,
merged and overwritten (dynamic partition overwrite), so a batch's cost follows its
own size, not the table's. The stream itself keeps no state: the running totals
live in the table, so nothing grows in executor memory or the state store as the
number of groups grows, and a late file adds to any earlier group.

Every row of a month records the last micro-batch merged into that month. A batch
replayed after a failure (the query's checkpoint replays only the last, uncommitted
batch, with the same files) skips the months that already hold it and merges into
the others, so a restart neither loses nor double counts a file, even when the
failure came between the rewrites of two months.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.lookups import BROADCAST_ROW_LIMIT
from salesmart.schema import MONEY_SUM
from salesmart.session import checkpoint_dir
from salesmart.sources.files import ANY_AGE, TXNS_FILE_PATTERN, batch_limit, matches
from salesmart.sources.rows import cast_txns

KEYS = ["saleDate", "rID", "productName"]
MONTH = "saleMonth"
APPLIED = "appliedBatch"

REP_FACTS_STREAM = T.StructType(
    [
        T.StructField("saleDate", T.DateType()),
        T.StructField("rID", T.IntegerType()),
        T.StructField("productName", T.StringType()),
        T.StructField("totalSales", MONEY_SUM),
        T.StructField("totalUnits", T.LongType()),
        T.StructField("totalTxns", T.LongType()),
    ]
)

# The stored table: the facts, the last micro-batch merged into their month, and
# the sale month they are partitioned by.
STORED = T.StructType(
    [*REP_FACTS_STREAM.fields, T.StructField(APPLIED, T.LongType()), T.StructField(MONTH, T.StringType())]
)
MEASURES = ["totalSales", "totalUnits", "totalTxns"]

TXN_ROWS = (
    "file_name string, txn_id string, rep_id string, customer string, country string, "
    "sale_date string, product string, qty string, total string, currency string, "
    "landed_at timestamp"
)


def _month(c: str = "saleDate"):
    return F.date_format(F.col(c), "yyyy-MM")


def group_totals(staged: DataFrame, reps: DataFrame, broadcast_reps: bool = True) -> DataFrame:
    """Totals per (saleDate, rID, productName) of sales matched to a rep.

    ``broadcast_reps`` sends the rep ids to every task; pass it only when the reps
    table is known to be small.
    """
    rep_ids = reps.select("rID")
    rep_ids = F.broadcast(rep_ids) if broadcast_reps else rep_ids
    matched = staged.join(rep_ids, staged["repID"] == rep_ids["rID"], "inner")
    return matched.groupBy("saleDate", "rID", F.col("product").alias("productName")).agg(
        F.sum("total").cast(MONEY_SUM).alias("totalSales"),
        F.sum("qty").cast("bigint").alias("totalUnits"),
        F.count(F.lit(1)).alias("totalTxns"),
    )


def ensure_table(spark: SparkSession, table: str) -> None:
    """Create the empty partitioned facts table when it does not exist yet."""
    try:
        spark.read.parquet(table).schema
    except AnalysisException:
        empty = spark.createDataFrame([], STORED)
        empty.write.mode("ignore").partitionBy(MONTH).parquet(table)


def _same_month(left: DataFrame, right: DataFrame):
    return left[MONTH].eqNullSafe(right[MONTH])


def add_increments(increments: DataFrame, table: str, batch_id: int) -> None:
    """Add one micro-batch's group totals into the table, rewriting only their months.

    ``increments`` has one row per group the batch touches (the
    ``REP_FACTS_STREAM`` columns). Months already marked with ``batch_id`` or a later
    batch hold these increments and are rewritten unchanged.
    """
    spark = increments.sparkSession
    checkpoint_dir(spark)
    changed = increments.withColumn(MONTH, _month()).persist()
    stored = spark.read.schema(STORED).parquet(table)
    # A few values, one per calendar month: they pick the partitions that are read.
    months = [row[0] for row in changed.select(MONTH).distinct().collect()]
    in_months = F.col(MONTH).isin([m for m in months if m is not None])
    touched = stored.where(in_months | F.col(MONTH).isNull() if None in months else in_months)
    done = touched.where(F.col(APPLIED) >= batch_id).select(MONTH).distinct()
    fresh = changed.join(done, _same_month(changed, done), "left_anti")
    # Grouping puts null keys together, as the null-safe key of a group asks.
    merged = (
        touched.select(*KEYS, *MEASURES, MONTH)
        .unionByName(fresh)
        .groupBy(*KEYS, MONTH)
        .agg(
            F.sum("totalSales").cast(MONEY_SUM).alias("totalSales"),
            F.sum("totalUnits").alias("totalUnits"),
            F.sum("totalTxns").alias("totalTxns"),
        )
        .withColumn(APPLIED, F.lit(batch_id).cast("bigint"))
        .select(*STORED.fieldNames())
        # The table is read and overwritten in one job, so cut the lineage first.
        .checkpoint(eager=True)
    )
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(table)
    )
    changed.unpersist()


def check_checkpoint(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Fail when a table that holds facts meets a checkpoint that has not seen them.

    Batch numbers start again with a new checkpoint, so the table's months would take
    its first batches for replays and skip them.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/offsets")
    known = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    if not known and not spark.read.schema(STORED).parquet(table).isEmpty():
        raise ValueError(f"{table} was filled under another checkpoint than {checkpoint}; use that one or a new table")


def _apply_batch(staged: DataFrame, batch_id: int, reps: DataFrame, broadcast_reps: bool, table: str) -> None:
    add_increments(group_totals(staged, reps, broadcast_reps), table, batch_id)


def start_rep_facts(
    spark: SparkSession,
    landing: str,
    reps: DataFrame,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the rep facts table at ``table`` current.

    ``landing`` is a folder of Parquet files of element rows; they are consumed
    oldest first, ``files_per_batch`` at a time or, without that number, up to
    ``BATCH_BYTES`` of them: each batch rewrites the months it touches. ``reps`` is the fixed staged reps
    table; it is broadcast only when it has at most ``BROADCAST_ROW_LIMIT`` rows,
    counted once here. ``checkpoint`` must be on storage shared by the cluster and stay
    with its table: a filled table with a new checkpoint is refused.
    """
    ensure_table(spark, table)
    check_checkpoint(spark, table, checkpoint)
    broadcast_reps = reps.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    rows = (
        spark.readStream.schema(TXN_ROWS)
        .options(**batch_limit(files_per_batch))
        .option("latestFirst", "false")
        .option("maxFileAge", ANY_AGE)
        .parquet(landing)
    )
    staged = cast_txns(rows.where(matches("file_name", TXNS_FILE_PATTERN)))
    writer = (
        staged.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: _apply_batch(batch, batch_id, reps, broadcast_reps, table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rep_facts(spark: SparkSession, table: str) -> DataFrame:
    """The current rep facts, one row per group, without the partition column."""
    stored = spark.read.schema(STORED).parquet(table)
    return stored.select(*REP_FACTS_STREAM.fieldNames())
