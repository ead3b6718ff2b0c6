"""Money collected per day, kept current as payments arrive.

Payments may be delivered again at any time, so the stream remembers every payment id (in its state, which is
checkpointed with the totals).  After each batch the daily totals, whose number is bounded by the calendar, are
published as a new version of a stored table.  A batch that is repeated after a stop publishes the same
totals again, so no payment is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditflow.functions.common import MONEY
from creditflow.functions.dates import local_date, period_of
from creditflow.sources.month_store import write_months


def daily_totals(payments: DataFrame) -> DataFrame:
    """Payments with a date, each ``payment_id`` once, summed by local day and currency.

    ``late_amount`` is what was recorded in a later month than it was paid."""
    paid, recorded = local_date("paid_at"), local_date("recorded_at")
    return (payments.where(F.col("paid_at").isNotNull()).dropDuplicates(["payment_id"])
            .groupBy(paid.alias("paid_on"), "currency").agg(
                F.count("*").alias("payments"), F.sum("amount").cast(MONEY).alias("amount"), F.sum("capital_paid").cast(MONEY).alias("capital"),
                F.sum(F.when(period_of(recorded) > period_of(paid), F.col("amount")).otherwise(0)).cast(MONEY).alias("late_amount")))


def start_daily_collections(spark: SparkSession, source: str, totals: str, checkpoint: str, schema: T.StructType,
                            available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the table of months at ``totals`` current with the Parquet files that arrive under ``source``.

    With ``available_now`` the query takes what is there and stops; started again with the same ``checkpoint`` it goes on."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def publish(batch: DataFrame, _: int) -> None:
        write_months(batch.withColumn("period", period_of("paid_on")), totals, (0, 999912))

    writer = (daily_totals(reader.parquet(source)).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
