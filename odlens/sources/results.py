"""Result files of a model run: labelled markets and the cluster summary as
headered UTF-8 CSV folders, one pair per k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def results_paths(out_dir: str, k: int) -> dict:
    base = out_dir.rstrip("/")
    return {"labelled": f"{base}/results_labeled__{k}_clusters",
            "summary": f"{base}/per_cluster_summary__{k}_clusters"}


def _csv_ready(df: DataFrame) -> DataFrame:
    """CSV has no arrays: array columns are written as ';'-joined text."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "array":
            cols.append(F.array_join(F.col(f.name).cast("array<string>"), ";").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    (_csv_ready(df).write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .csv(path))


def named_means(summary: DataFrame, names: list[str]) -> DataFrame:
    """A cluster summary with one column per feature instead of the array of means."""
    return summary.select("cluster_kmeans", "OD_ndir_count",
                          *[F.col("feature_means")[i].alias(name) for i, name in enumerate(names)])


def write_results(labelled: DataFrame, summary: DataFrame, out_dir: str, k: int, names: list[str]) -> dict:
    """Replace the CSV folders of this k with the labelled markets and the summary."""
    paths = results_paths(out_dir, k)
    write_csv(labelled, paths["labelled"])
    write_csv(named_means(summary, names), paths["summary"])
    return paths


def read_labelled(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read labelled markets back with their header and declared types."""
    return spark.read.option("header", True).schema(schema).csv(path)
