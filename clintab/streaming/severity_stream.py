"""Keep the severity distribution current while adverse-event records stream in.

The record counts per (arm, severity) are a streaming aggregation whose state
has one entry per arm and severity; after each micro-batch the complete
counts are turned into shares of the arm and published as a new version of a
small table (read it with ``clintab.sources.versions.read_table``).  Restarting from the checkpoint restores the counts, so rows
are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clintab.plans.safety import SEVERITY_LEVELS, severity_counts, with_arm_share
from clintab.sources.versions import write_table

OUTPUT_COLUMNS = ["TRT01A", "AESEV", "AESEVN", "Count", "Percent"]


def start_severity_stream(
    adae_stream: DataFrame, table_path: str, checkpoint_path: str,
    levels: list[str] = SEVERITY_LEVELS, trigger: dict | None = None,
) -> StreamingQuery:
    counts = severity_counts(adae_stream, levels)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(with_arm_share(batch).select(*OUTPUT_COLUMNS), table_path, ["TRT01A"], 1)

    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
