"""Incremental ingestion of ledger loads with Structured Streaming.

Ledger loads land as Parquet files in a folder.  The stream picks up new
files, and each micro-batch replaces, in a history table partitioned by
load day, exactly the days it carries (dynamic partition overwrite).  A
replayed micro-batch after a failure rewrites the same partitions with the
same rows, so the history is the same whether a batch ran once or twice;
the checkpoint records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditflow.functions.dates import local_date
from creditflow.sources.sinks import read_stored, replace_partitions

LOAD_KEY = ["loan_id", "instalment_no", "loaded_at"]


def prepare_load(batch: DataFrame) -> DataFrame:
    """Load day column and identical rows once."""
    return batch.withColumn("load_day", local_date("loaded_at")).dropDuplicates(LOAD_KEY)


def merge_into_history(spark: SparkSession, rows: DataFrame, history_path: str) -> None:
    """Add ``rows`` to the load days they belong to.

    A load day's files may arrive over several micro-batches, so a batch
    merges with the rows already stored for its days instead of replacing
    them; the merged days are materialised in the checkpoint folder before
    their partitions are overwritten, so the write never reads its own
    output.
    """
    from creditflow.session import cut_lineage
    stored = read_stored(spark, history_path)
    if stored is not None:
        days = rows.select("load_day").distinct()
        rows = stored.join(days, "load_day", "left_semi").unionByName(rows).dropDuplicates(LOAD_KEY)
        rows = cut_lineage(rows)
    replace_partitions(rows, history_path, "load_day")


def start_ledger_ingestion(spark: SparkSession, source_dir: str, history_path: str,
                           checkpoint: str, schema, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``source_dir`` into ``history_path``.

    With ``available_now`` the query processes what is there and stops
    (scheduled runs); otherwise it keeps running and picks up new loads.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    loads = reader.load(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_history(batch.sparkSession, prepare_load(batch), history_path)

    writer = loads.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
