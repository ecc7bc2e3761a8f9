"""Parsing whole XML documents of the second feed into element rows.

The second feed arrives as raw documents: one row per file with its base name and
its whole text (``file_name``, ``body``, plus ``landed_at``). Parsing happens in
Spark expressions, all JVM-side:

* ``xpath_int(body, 'count(//tag)')`` counts the elements at any depth. It parses
  the whole document, so a matching file that is not well-formed fails the job.
* ``regexp_extract_all`` cuts the document (comments removed) into one string per
  element, wherever it sits (inside ``<batch>`` or ``<division>`` wrappers too).
* Entities that a document declares itself are replaced by their texts first.
* ``from_xml`` parses each element under a fixed schema: entities decoded, CDATA
  read as text, surrounding spaces kept. Every child is read as an array so that
  "the first child" is well defined when an element repeats a child.

The result has the column names and text values of the element rows of the main
feed (``txn_rows`` / ``roster_rows``), so both feeds are staged by the same casts.
Documents are independent, so the work spreads over as many tasks as there are
documents; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.files import (
    REPS_FILE_PATTERN,
    TXNS_FILE_PATTERN,
    decoded_name,
    first_matching_name,
    matches,
    require_match,
)
from salesmart.sources.rows import cast_txns, roster_to_reps

_CDATA = r"<!\[CDATA\[.*?\]\]>"
# A comment, or CDATA (group 1), inside which comment marks are plain text.
_COMMENT_OR_CDATA = rf"(?s)({_CDATA})|<!--.*?-->"
_BYTE_ORDER_MARK = "^\ufeff"
# What a document declares about itself before its first element.
_DECLARATIONS = r"(?s)^[^<]*(?:<\?.*?\?>[^<]*)*<!DOCTYPE[^\[>]*\[(.*?)\]\s*>"
_ENTITY = r"""<!ENTITY\s+([^\s%]+)\s+(?:"([^"]*)"|'([^']*)')\s*>"""
_CDATA_OR_OTHER = rf"(?s){_CDATA}|(?:(?!<!\[CDATA\[).)++"
# An entity's text may name other entities, this many deep.
_ENTITY_DEPTH = 4

TXN_ELEMENT_SCHEMA = (
    "_txnID string, _repID string, customer array<string>, country array<string>, "
    "sale array<struct<date: array<string>, product: array<string>, "
    "qty: array<string>, total: array<struct<_VALUE: string, _currency: string>>>>"
)

REP_ELEMENT_SCHEMA = (
    "_rID string, name array<struct<first: array<string>, sur: array<string>>>, "
    "territory array<string>, commission array<string>"
)

# Exact text: no trimming, failure on a malformed element.
_XML_OPTIONS = {"mode": "FAILFAST", "ignoreSurroundingSpaces": "false"}


def element_pattern(tag: str) -> str:
    """Regex for CDATA, or for one whole ``tag`` element (group 1), in XML without comments.

    Quoted attribute values may hold ``>``, CDATA inside the element may hold tags, and
    only the exact tag name counts. Every repetition is possessive, so a long element
    needs neither backtracking nor stack.
    """
    attributes = r"""(?:[^>"']|"[^"]*+"|'[^']*+')*+"""
    content = rf"(?:[^<]|{_CDATA}|<(?!/{tag}\s*>))*+"
    return rf"(?s){_CDATA}|(<{tag}(?=[\s/>]){attributes}(?:(?<=/)>|(?<!/)>{content}</{tag}\s*>))"


def element_count(body: Column | str, tag: str) -> Column:
    """Number of ``tag`` elements at any depth; fails on a malformed document."""
    body = F.col(body) if isinstance(body, str) else body
    return F.xpath_int(F.regexp_replace(body, _BYTE_ORDER_MARK, ""), F.lit(f"count(//{tag})")).cast("bigint")


def expand_entities(body: Column) -> Column:
    """The document with the texts of the entities that it declares itself in place of their names.

    Elements are parsed one by one, without the document's declarations. Names inside CDATA
    are plain text. Entities in other files are not read: using one fails the job.
    """
    declared = F.regexp_extract(body, _DECLARATIONS, 1)
    group = lambda n: F.regexp_extract_all(declared, F.lit(_ENTITY), F.lit(n))
    texts = F.zip_with(group(2), group(3), lambda a, b: F.concat(a, b))
    entities = F.zip_with(group(1), texts, lambda name, text: F.struct(F.concat(F.lit("&"), name, F.lit(";")).alias("name"), text.alias("text")))
    repeated = F.flatten(F.array_repeat(entities, _ENTITY_DEPTH))
    named = lambda part: F.aggregate(repeated, part, lambda done, x: F.replace(done, x["name"], x["text"]))
    parts = F.regexp_extract_all(body, F.lit(_CDATA_OR_OTHER), F.lit(0))
    expanded = F.array_join(F.transform(parts, lambda x: F.when(x.startswith("<![CDATA["), x).otherwise(named(x))), "")
    return F.when(F.contains(declared, F.lit("<!ENTITY")), expanded).otherwise(body)


def split_elements(body: Column | str, tag: str) -> Column:
    """Array of the text of every ``tag`` element of the document, in order.

    Fails when it finds another number of elements than an XML parser does, as for
    elements nested in each other, so that none is lost unnoticed.
    """
    body = F.col(body) if isinstance(body, str) else body
    uncommented = expand_entities(F.regexp_replace(body, _COMMENT_OR_CDATA, "$1"))
    found = F.filter(F.regexp_extract_all(uncommented, F.lit(element_pattern(tag)), 1), lambda x: x != "")
    wrong = F.raise_error(F.lit(f"a document has {tag} elements that cannot be told apart"))
    return F.when(F.size(found) == element_count(body, tag), found).otherwise(wrong)


def _text(c: Column) -> Column:
    """An element's text, null for an empty or absent element."""
    return F.nullif(c, F.lit(""))


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def txn_elements(docs: DataFrame) -> DataFrame:
    """One row per ``<txn>`` element of each document, as text columns.

    Columns are those of ``txn_rows``: file_name, txn_id, rep_id, customer,
    country, sale_date, product, qty, total, currency and landed_at.
    """
    elements = docs.select(
        "file_name", "landed_at", F.explode(split_elements("body", "txn")).alias("_el")
    )
    parsed = elements.select(
        "file_name", "landed_at", F.from_xml("_el", TXN_ELEMENT_SCHEMA, _XML_OPTIONS).alias("t")
    )
    sale = _first(F.col("t.sale"))
    total = _first(sale.getField("total"))
    return parsed.select(
        "file_name",
        _text(F.col("t._txnID")).alias("txn_id"),
        _text(F.col("t._repID")).alias("rep_id"),
        _text(_first(F.col("t.customer"))).alias("customer"),
        _text(_first(F.col("t.country"))).alias("country"),
        _text(_first(sale.getField("date"))).alias("sale_date"),
        _text(_first(sale.getField("product"))).alias("product"),
        _text(_first(sale.getField("qty"))).alias("qty"),
        _text(total.getField("_VALUE")).alias("total"),
        total.getField("_currency").alias("currency"),
        "landed_at",
    )


def rep_elements(docs: DataFrame) -> DataFrame:
    """One row per ``<rep>`` element, as the text columns of ``roster_rows``."""
    elements = docs.select("file_name", F.explode(split_elements("body", "rep")).alias("_el"))
    parsed = elements.select(
        "file_name", F.from_xml("_el", REP_ELEMENT_SCHEMA, _XML_OPTIONS).alias("r")
    )
    name = _first(F.col("r.name"))
    return parsed.select(
        "file_name",
        _text(F.col("r._rID")).alias("rid"),
        _text(_first(name.getField("first"))).alias("first_name"),
        _text(_first(name.getField("sur"))).alias("sur_name"),
        _text(_first(F.col("r.territory"))).alias("territory"),
        _text(_first(F.col("r.commission"))).alias("commission"),
    )


def txn_documents(docs: DataFrame) -> DataFrame:
    """The transaction documents: names matching the pattern, nothing else."""
    return docs.where(matches("file_name", TXNS_FILE_PATTERN))


def roster_documents(docs: DataFrame) -> DataFrame:
    """The roster documents: names matching the pattern, nothing else."""
    return docs.where(matches("file_name", REPS_FILE_PATTERN))


def count_txn_elements(docs: DataFrame) -> DataFrame:
    """Lineage per transaction file: its name and how many ``<txn>`` it holds."""
    return txn_documents(docs).select(
        F.col("file_name").alias("sourceFile"),
        element_count("body", "txn").alias("txnElements"),
    )


def read_xml_folder(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Documents of a folder whose base names match ``glob``, one row per file.

    Only matching files are opened. ``landed_at`` is the file's modification
    time. Each file is read whole as UTF-8 text.
    """
    docs = spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True)
    return docs.select(
        decoded_name(F.col("_metadata.file_name")).alias("file_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def scan_txns(docs: DataFrame) -> DataFrame:
    """Staged sales of every matching transaction document, one per ``<txn>``.

    The casts are those of the main feed's staging; ``sourceFile`` is the file's
    base name. Fails when no name matches.
    """
    require_match(docs, "file_name", TXNS_FILE_PATTERN)
    return cast_txns(txn_elements(txn_documents(docs)))


def scan_reps(docs: DataFrame) -> DataFrame:
    """Reps of the first matching roster document, one per ``<rep>`` at any depth.

    Fails when no name matches or the chosen document is not well-formed.
    """
    first = first_matching_name(docs, "file_name", REPS_FILE_PATTERN)
    chosen = docs.where(F.col("file_name") == F.lit(first))
    return roster_to_reps(rep_elements(chosen))
