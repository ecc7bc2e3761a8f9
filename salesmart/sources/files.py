"""Choosing input files by name.

A rep roster is a file whose name ends in a match of ``pharmaReps.*\\.xml``; a
transaction file one whose name ends in a match of ``pharmaSalesTxn.*\\.xml``. Both
patterns are case-sensitive and may start anywhere in the name, so in-progress
``.xml.part`` uploads, upper-case ``.XML`` names and unrelated documents are left
out. Only the first roster in byte order is loaded; every transaction file is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPS_FILE_PATTERN = r"pharmaReps.*\.xml$"
TXNS_FILE_PATTERN = r"pharmaSalesTxn.*\.xml$"

# The same selections as Hadoop globs, for file listings and streaming sources.
REPS_FILE_GLOB = "*pharmaReps*.xml"
TXNS_FILE_GLOB = "*pharmaSalesTxn*.xml"


class NoInputFiles(RuntimeError):
    """Raised when a load finds no file matching its pattern."""


def matches(name: Column | str, pattern: str) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    return name.rlike(pattern)


def first_matching_name(names: DataFrame, column: str, pattern: str) -> str:
    """The smallest name in byte order that matches ``pattern``; fails if none does."""
    row = names.where(matches(column, pattern)).agg(F.min(column)).first()
    if row is None or row[0] is None:
        raise NoInputFiles(f"no file name matches {pattern!r}")
    return row[0]


#: For streams of files: take late files however old they are. Every file name taken is
#: remembered in the stream's checkpoint, about a hundred bytes each.
ANY_AGE = "36500d"

#: Bytes of waiting files that a stream takes at a time, oldest first. A batch costs a second or
#: more however little it holds, so a backlog of many small files is taken in few batches.
BATCH_BYTES = 256 * 1024 * 1024


def batch_limit(files_per_batch: int | None, batch_bytes: int = BATCH_BYTES) -> dict[str, str]:
    """Source option that ends a stream's batch: after so many files, or else so many bytes."""
    if files_per_batch is None:
        return {"maxBytesPerTrigger": str(batch_bytes)}
    return {"maxFilesPerTrigger": str(files_per_batch)}


def require_match(names: DataFrame, column: str, pattern: str) -> None:
    """Fail unless at least one name matches ``pattern``."""
    if names.where(matches(column, pattern)).limit(1).count() == 0:
        raise NoInputFiles(f"no file name matches {pattern!r}")


def file_roles(roster_names: DataFrame, txn_names: DataFrame) -> DataFrame:
    """Role of every file name: 'reps' for the first roster, 'txns', or 'ignored'.

    ``roster_names`` and ``txn_names`` each have a ``file_name`` column. The job
    fails when no roster name or no transaction name matches its pattern.
    """
    first_roster = first_matching_name(roster_names, "file_name", REPS_FILE_PATTERN)
    require_match(txn_names, "file_name", TXNS_FILE_PATTERN)
    rosters = roster_names.select("file_name").distinct().withColumn(
        "role", F.when(F.col("file_name") == first_roster, "reps")
    )
    txns = txn_names.select("file_name").distinct().withColumn(
        "role", F.when(matches("file_name", TXNS_FILE_PATTERN), "txns")
    )
    # A name can occur in both inputs; a role from either side wins over 'ignored'.
    return (
        rosters.unionByName(txns)
        .groupBy("file_name")
        .agg(F.coalesce(F.max("role"), F.lit("ignored")).alias("role"))
    )


def discover_files(roster_rows: DataFrame, txn_rows: DataFrame) -> DataFrame:
    """Roles of the main feed's files, from the rows split out of them."""
    return file_roles(roster_rows.select("file_name"), txn_rows.select("file_name"))


def decoded_name(encoded: Column) -> Column:
    """The base name as stored on disk, from the percent-encoded name Spark reports.

    ``_metadata.file_name`` and listing paths percent-encode characters such as the
    space; a literal '+' must survive the decoding, so it is encoded first.
    """
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def list_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Files of a folder: base name, path, length and modification time.

    Uses the binary-file source without its content column, so only the listing
    is read.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(folder).select("path", "length", "modificationTime")
    return listing.withColumn("file_name", F.regexp_extract("path", r"([^/]*)$", 1))


def discover_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Roles of the files of one folder holding both rosters and transaction files."""
    names = list_folder(spark, folder).select(decoded_name(F.col("file_name")).alias("file_name"))
    return file_roles(names, names)
