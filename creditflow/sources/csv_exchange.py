"""Tables as CSV files that give back exactly what was written.

Null is an empty field and empty text a quoted one; a quote inside a value is doubled, and nothing else is
special, so line breaks, backslashes and outer spaces survive.  Records may span lines, so a file is read
by one task: the export writes as many files as the table has partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False}
# Read in place of an empty field that is not quoted.  No text in a table holds this character.
NULL_MARK = "\uffff"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files to the new folder ``path``."""
    df.write.options(**FORMAT, nullValue="", emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, required: str) -> DataFrame:
    """Read headed CSV files of ``schema``, with ``error``: the text of a record that breaks it.

    A record breaks the schema if it has too few or too many fields, a value of another type, or none in
    ``required``.  Its columns are null; other records load as usual."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("error", T.StringType())])).options(
        **FORMAT, multiLine=True, nullValue=NULL_MARK, emptyValue="", mode="PERMISSIVE", columnNameOfCorruptRecord="error",
        columnPruning=False, maxCharsPerColumn=-1).csv(path)
    columns = [F.col(f.name) for f in schema.fields]
    # A missing required value is no parsing error, so its record is put together again.
    error = F.coalesce("error", F.when(F.col(required).isNull(), F.to_csv(F.struct(*columns), {"quote": '"', "escape": '"', "nullValue": ""})))
    good = error.isNull()
    return rows.select(*[F.when(good, c).alias(f.name) for c, f in zip(columns, schema.fields)], error.alias("error"))
