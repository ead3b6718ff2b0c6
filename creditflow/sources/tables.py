"""Access to the raw input tables.

Tables are Parquet folders or files named after the table under one root
(``<root>/<name>.parquet``), or catalog tables.  Reads are lazy; projection and
filters given here or applied later reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, source: str, columns: list[str] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Read a catalog table or a Parquet path with projection and filter.

    ``source`` is a table name known to the catalog or a path.  ``columns``
    and ``where`` are pushed down to the scan by the optimizer.
    """
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


@dataclass
class TableSource:
    """Lazy accessor for the input tables under one root folder.

    ``src.ledger`` returns the ``ledger`` table; frames are created once per
    accessor so that a job reading a table twice shares one scan in the plan.
    """

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def define_view(spark: SparkSession, name: str, sql: str, params: dict | None = None) -> DataFrame:
    """Register a named view from parameterised SQL (``:cut`` style markers
    bound from ``params``), so views can stack on views."""
    df = spark.sql(sql, args=params or {})
    df.createOrReplaceTempView(name)
    return df


def extract_documents(df: DataFrame, json_col: str, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Turn JSON text into typed columns.  ``fields`` maps output name to
    (JSON path, type); ``{"$date": epoch_ms}`` values are read with type
    ``epoch_ms`` and become timestamps.  Invalid documents give nulls."""
    from pyspark.sql import functions as F
    cols = []
    for name, (path, typ) in fields.items():
        raw = F.get_json_object(F.col(json_col), path)
        if typ == "epoch_ms":
            v = F.timestamp_millis(F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast("bigint")))
        else:
            v = raw.try_cast(typ)
        cols.append(v.alias(name))
    return df.select("*", *cols)
