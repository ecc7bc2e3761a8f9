"""Declared schemas of the staged records, the normalised layer and the star layer.

Each table is described once: its Spark schema, its primary key, its unique
columns and its foreign keys. Writers enforce the schemas, the quality checks read
the keys, and ``describe_tables`` reports them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "decimal(18,2)": MONEY,
    "decimal(28,2)": MONEY_SUM,
}


def _schema(columns: str) -> T.StructType:
    """Schema from 'name type, name type, ...' using the few types the tables need."""
    fields = []
    for part in columns.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


STAGED_TXNS = _schema(
    "txnID int, repID int, customer string, country string, product string, qty int, "
    "total decimal(18,2), currency string, saleDate date, sourceFile string"
)

REPS = _schema(
    "rID int, firstName string, surName string, territory string, commission double"
)


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of one stored table."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: dict[str, str] = field(default_factory=dict)
    generated_key: bool = False
    #: A text column that names the folder of a row; it is stored, but is no column of the table.
    folder: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_schema(self) -> T.StructType:
        folder = [T.StructField(self.folder, T.StringType())] if self.folder else []
        return T.StructType([*self.schema.fields, *folder])


#: Month of the sale date, such as 2024-11: fact tables have a folder for each.
SALE_MONTH = "saleMonth"

NORMALIZED = {
    "reps": TableSpec("reps", REPS, primary_key=("rID",)),
    "products": TableSpec(
        "products",
        _schema("pID bigint, productName string"),
        primary_key=("pID",),
        unique=("productName",),
        generated_key=True,
    ),
    "customers": TableSpec(
        "customers",
        _schema("cID bigint, customerName string, country string"),
        primary_key=("cID",),
        generated_key=True,
    ),
    "currencies": TableSpec(
        "currencies",
        _schema("cuID bigint, currency string"),
        primary_key=("cuID",),
        unique=("currency",),
        generated_key=True,
    ),
    "sources": TableSpec(
        "sources",
        _schema("sourceID bigint, sourceFile string"),
        primary_key=("sourceID",),
        unique=("sourceFile",),
        generated_key=True,
    ),
    "sales": TableSpec(
        "sales",
        _schema(
            "sID bigint, repID int, cID bigint, pID bigint, saleDate date, qty int, "
            "total decimal(18,2), cuID bigint, txnID int, sourceID bigint"
        ),
        primary_key=("sID",),
        foreign_keys={
            "repID": "reps.rID",
            "cID": "customers.cID",
            "pID": "products.pID",
            "cuID": "currencies.cuID",
            "sourceID": "sources.sourceID",
        },
        generated_key=True,
    ),
}

STAR = {
    "dimDate": TableSpec(
        "dimDate",
        _schema("dateID bigint, saleDate date, year int, quarter int"),
        primary_key=("dateID",),
        generated_key=True,
    ),
    "dimRegion": TableSpec(
        "dimRegion",
        _schema("regionID bigint, territory string"),
        primary_key=("regionID",),
        unique=("territory",),
        generated_key=True,
    ),
    "dimProduct": TableSpec(
        "dimProduct",
        _schema("pID bigint, productName string"),
        primary_key=("pID",),
        unique=("productName",),
    ),
    "dimRep": TableSpec(
        "dimRep", _schema("rID int, firstName string, surName string"), primary_key=("rID",)
    ),
    "sales_facts": TableSpec(
        "sales_facts",
        _schema(
            "sfID bigint, dateID bigint, regionID bigint, totalSales decimal(28,2), "
            "totalUnits bigint"
        ),
        primary_key=("sfID",),
        foreign_keys={"dateID": "dimDate.dateID", "regionID": "dimRegion.regionID"},
        generated_key=True,
        folder=SALE_MONTH,
    ),
    "rep_facts": TableSpec(
        "rep_facts",
        _schema(
            "rfID bigint, dateID bigint, rID int, pID bigint, totalSales decimal(28,2), "
            "totalUnits bigint, totalTxns bigint"
        ),
        primary_key=("rfID",),
        foreign_keys={
            "dateID": "dimDate.dateID",
            "rID": "dimRep.rID",
            "pID": "dimProduct.pID",
        },
        generated_key=True,
        folder=SALE_MONTH,
    ),
}

# Text columns of the star that are declared VARCHAR(100).
STAR_TEXT_LIMIT = 100
STAR_TEXT_COLUMNS = (
    ("dimProduct", "productName"),
    ("dimRep", "firstName"),
    ("dimRep", "surName"),
    ("dimRegion", "territory"),
)
