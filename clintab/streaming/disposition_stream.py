"""Maintain the DS table from raw disposition entries arriving as a stream.

Each micro-batch (1) appends its raw entries and its number to a store
partitioned by subject bucket, where entries of a replayed batch count once by
their row_id, and (2) rebuilds the subjects the batch touches from all of their
stored entries and upserts them into the DS table.  Late
entries therefore move their subject's sequence numbers, study days and visit
numbers like any other.  The streaming checkpoint records committed batches,
so a restarted query resumes after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from clintab.plans.disposition import subject_id
from clintab.plans.upkeep import DEFAULT_BUCKETS, rebuild_ds_subjects, replace_subjects
from clintab.session import scratch_path
from clintab.sources.tables import written
from clintab.sources.versions import part_of

BUCKET = "subject_bucket"
BATCH = "batch_number"


def start_ds_stream(
    raw_stream: DataFrame, study_ct: DataFrame, table_path: str, raw_store_path: str,
    checkpoint_path: str, corrected: bool = False, buckets: int = DEFAULT_BUCKETS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream; ``raw_stream`` is a streaming DataFrame of raw entries."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        subject = subject_id(F.col("PATNUM")).alias("USUBJID")
        entries = batch.select("*", subject, F.lit(batch_id).cast("long").alias(BATCH)).withColumn(BUCKET, part_of(["USUBJID"], buckets))
        entries.drop("USUBJID").repartition(BUCKET).write.mode("append").partitionBy(BUCKET).parquet(raw_store_path)
        # The batch is read from its source once; from here on its entries come from the store.
        schema = StructType([*batch.schema.fields, StructField(BATCH, LongType()), StructField(BUCKET, IntegerType())])
        stored = spark.read.schema(schema).parquet(raw_store_path)
        touched = written(stored.where(F.col(BATCH) == batch_id).select(subject, BUCKET).distinct(), scratch_path(spark, "touched"))
        touched_buckets = [r[0] for r in touched.select(BUCKET).distinct().collect()]
        if not touched_buckets:
            return
        rebuilt = rebuild_ds_subjects(stored.where(F.col(BUCKET).isin(touched_buckets)), touched, study_ct, corrected)
        replace_subjects(spark, table_path, rebuilt, ["USUBJID"], buckets, touched)

    writer = raw_stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_path)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
