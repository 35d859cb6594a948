"""The whole data step in one run: staged archives to prepared tickets per quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odlens.plans.maintenance import load_quarters, read_prepared_stage, rows_of
from odlens.plans.prepare import write_checks
from odlens.schemas import COUPON_COLUMNS, TICKET_COLUMNS
from odlens.session import materialize
from odlens.sources.archives import archive_listing, archive_rows, unpack_archives
from odlens.sources.stages import commit_quarters, new_load_id, write_quarters

SET_ASIDE = "archives_set_aside"


def distinct_archives(listing: DataFrame) -> DataFrame:
    """Every staged path with the path that stands for all equal archives of its kind and period."""
    content = ["kind", "file_year", "file_quarter", "digest"]
    hashed = materialize(listing.select("path", *content[:3], F.sha2("content", 256).alias("digest")))
    return hashed.join(hashed.groupBy(*content).agg(F.min("path").alias("stands_for")), content)


def judged_archives(unpacked: DataFrame) -> DataFrame:
    """Per unpacked archive the reason to leave it out; null for one that is readable and all of its period."""
    strange = ~F.coalesce((F.col("Year") == F.col("file_year")) & (F.col("Quarter") == F.col("file_quarter")), F.lit(False))
    counted = unpacked.groupBy("path").agg(F.max("error").alias("error"), F.count_if(~F.col("marker")).alias("n"),
                                           F.count_if(~F.col("marker") & strange).alias("strange"))
    off = F.when(F.col("strange") > 0, F.format_string("%d of %d rows are of another period", "strange", "n"))
    return counted.select("path", F.coalesce("error", off).alias("reason"))


def prepare_archives(archives: DataFrame, out_dir: str, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Prepare the tickets of all staged archives, or of one period, and return them.

    Equal archives are recognised by a digest and unpacked once. An archive is used
    only if it is readable and every row is of the period in its name; the others are
    listed in ``archives_set_aside`` with the reason. Under ``out_dir``, the run replaces
    its periods in ``tickets_pp``, ``coupons_pp`` and that list, also where nothing
    is left of them, and writes its ``checks`` and ``dropped`` itinerary count.
    """
    spark = archives.sparkSession
    listing = archive_listing(archives)
    for column, wanted in (("file_year", year), ("file_quarter", quarter)):
        if wanted is not None:
            listing = listing.where(F.col(column) == wanted)
    staged = materialize(distinct_archives(listing))
    periods = sorted(map(tuple, staged.select("file_year", "file_quarter").distinct().collect()))
    once = archives.join(staged.select(F.col("stands_for").alias("path")).distinct(), "path", "left_semi")
    tables, judged = [], []
    for kind, columns in (("Ticket", TICKET_COLUMNS), ("Coupon", COUPON_COLUMNS)):
        unpacked = materialize(unpack_archives(once, kind))
        judged.append(materialize(judged_archives(unpacked)))
        used = judged[-1].where("reason IS NULL")
        tables.append(archive_rows(unpacked, kind).join(used, "path", "left_semi").select(*[name for name, _ in columns]))
    load_quarters(*tables, out_dir, periods)
    left_out = (staged.join(judged[0].unionByName(judged[1]).withColumnRenamed("path", "stands_for"), "stands_for").where("reason IS NOT NULL")
                .select(F.col("file_year").alias("Year"), F.col("file_quarter").alias("Quarter"), "kind", "path", "reason"))
    load_id = new_load_id()
    write_quarters(left_out, out_dir, SET_ASIDE, load_id)
    commit_quarters(spark, out_dir, [SET_ASIDE], periods, load_id)
    prepared = rows_of(read_prepared_stage(spark, out_dir), periods)
    write_checks(*tables, prepared, out_dir)
    return prepared
