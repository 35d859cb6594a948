"""Raw survey exports: headered CSV files named tickets_YEAR_QUARTER.csv or coupons_YEAR_QUARTER.csv.

An export is one file, or a folder of part files written together. Exports may list
their columns in any order and have others besides: each one's own header says
where a column is. A record with line breaks in quoted text stays whole, for which
Spark reads each file in one task; give large quarters as several part files.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odlens.schemas import COUPON_COLUMNS, TICKET_COLUMNS
from odlens.sources.tables import typed

TYPES = {"tickets": dict(TICKET_COLUMNS), "coupons": dict(COUPON_COLUMNS)}
WANTED = {
    "tickets": ["ItinID", "Coupons", "Origin", "RoundTrip", "OnLine", "DollarCred", "FarePerMile", "BulkFare", "RPCarrier", "ItinFare",
                "Distance", "ItinGeoType"],
    "coupons": ["ItinID", "MktID", "SeqNum", "Coupons", "Origin", "Dest", "Break", "TkCarrier", "OpCarrier", "RPCarrier", "FareClass",
                "Distance", "OriginState", "DestState"],
}


class MissingColumn(ValueError):
    """An export lacks a wanted column."""


def export_paths(spark: SparkSession, folder: str, kind: str) -> list[str]:
    """The exports of one kind anywhere under a folder; one for each quarter, as a rule."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path")
    export = F.regexp_extract("path", rf"^(.*[/=]{kind}_[0-9]+_[0-9]+\.csv)(/[^/]*)?$", 1).alias("export")
    return sorted(r.export for r in files.select(export).where("export != ''").distinct().collect())


def scan_exports(spark: SparkSession, folder: str, kind: str, columns: list[str] | None = None) -> DataFrame:
    """Typed rows of every 'tickets' or 'coupons' export under ``folder``: Year, Quarter and the wanted columns.

    Year and Quarter come from the export's name. Text is kept as it is, but for empty
    text, which is null. A number that cannot be read is null. Raises ``MissingColumn``,
    naming the export and the column, before anything is read in full.
    """
    wanted = [c for c in columns or WANTED[kind] if c not in ("Year", "Quarter")]
    reader = {"multiLine": True, "escape": '"', "encoding": "UTF-8"}
    alike = defaultdict(list)
    for path in export_paths(spark, folder, kind):
        first = spark.read.options(**reader).csv(path).first()
        header = tuple((name or "").strip("﻿") for name in first or ())
        for name in wanted:
            if name not in header:
                raise MissingColumn(f"{path} has no column {name}")
        alike[header].append(path)
    types = TYPES[kind]
    period = [F.regexp_extract("_metadata.file_path", rf"{kind}_([0-9]+)_([0-9]+)\.csv", i).cast("int").alias(name)
              for i, name in ((1, "Year"), (2, "Quarter"))]
    rows = spark.createDataFrame([], ", ".join(["Year int", "Quarter int", *(f"{c} {types[c].simpleString() if c in types else 'string'}" for c in wanted)]))
    for header, paths in alike.items():
        text = spark.read.options(header=True, **reader).schema(", ".join(f"c{i} string" for i in range(len(header)))).csv(paths)
        picked = [typed(F.nullif(F.col(f"c{header.index(c)}"), F.lit("")), types.get(c)).alias(c) for c in wanted]
        rows = rows.unionByName(text.select(*period, *picked))
    return rows
