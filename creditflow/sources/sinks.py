"""Writing results: Parquet and CSV tables, partition replacement, catalog
registration and fixed-layout bundles."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.sources.csv_exchange import write_csv


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df`` and keep all others.

    Rerunning with the same input leaves the table unchanged, which makes a
    monthly or daily load repeatable.  ``df`` must not read ``path`` itself.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def register_table(df: DataFrame, name: str, key: str, buckets: int, path: str | None = None) -> DataFrame:
    """Store ``df`` in the catalog as ``name``, cut into ``buckets`` by ``key`` and sorted by it.

    Joins and groupings by ``key`` then need no shuffle of this table.  An existing table is left alone: its name is an error."""
    writer = df.write.bucketBy(buckets, key).sortBy(key)
    (writer.option("path", path) if path else writer).saveAsTable(name)
    return df.sparkSession.table(name)


def conform(df: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """Select a fixed column layout ``[(name, type), ...]``: existing columns
    are cast (matching names ignore case), absent ones become typed nulls."""
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for name, typ in layout:
        src = lower.get(name.lower())
        cols.append((F.col(f"`{src}`").try_cast(typ) if src else F.lit(None).cast(typ)).alias(name))
    return df.select(*cols)


def publish_bundle(tables: dict[str, DataFrame], layouts: dict[str, list[tuple[str, str]]],
                   root: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each table of a bundle in its fixed layout under the new folder ``root``;
    returns the path of each table."""
    paths = {}
    for name, df in tables.items():
        out = conform(df, layouts[name]) if name in layouts else df
        path = f"{root.rstrip('/')}/{name}"
        if fmt == "csv":
            write_csv(out, path)
        else:
            out.write.parquet(path)
        paths[name] = path
    return paths
