"""Alerts for streamed measurements below their municipality's target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.clean import clean_events
from panelforge.operators.marts import target_for_year
from panelforge.schema import RATE_RANGE
from panelforge.streaming.decode import decode_records
from panelforge.streaming.landing import dealt, located

ALERTS = ("event_id string, municipality_id string, municipality_name string, state_code string, year int, literacy_rate double, "
          "target double, gap double")


def raise_target_alerts(records: DataFrame, targets: DataFrame, municipalities: DataFrame, out_path: str, checkpoint: str) -> None:
    """Write one alert for each distinct event whose rate lies below its municipality's target of that year.

    ``records`` is the raw record stream; ``targets`` and ``municipalities`` are the cleaned tables, read anew for every micro-batch.
    Invalid records, rates outside the valid range and events without a target raise nothing. An event sent again alerts once,
    however much later it comes: the checkpoint remembers every alert, so its state grows with the alerts, not with the events.
    """
    spark = records.sparkSession
    aims = targets.select("municipality_id", "year", target_for_year("municipality").alias("target")).where("target is not null")
    events = clean_events(decode_records(dealt(records))).where(F.col("literacy_rate").between(*RATE_RANGE))
    below = events.join(aims, ["municipality_id", "year"]).where("literacy_rate < target")
    named = below.join(municipalities.select("municipality_id", "municipality_name", "state_code"), "municipality_id", "left")
    alerts = named.select("event_id", "municipality_id", "municipality_name", "state_code", "year", "literacy_rate", "target",
                          (F.col("literacy_rate") - F.col("target")).alias("gap")).dropDuplicates()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_path))

    out, fs = located(spark, out_path)
    fs.mkdirs(out)
    query = alerts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERTS).parquet(path).drop("batch_id")
