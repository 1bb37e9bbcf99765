"""Ingest landing records continuously into the two logs.

Each micro-batch of landing records goes through the same all-or-nothing
rules as the batch job.  A landing batch may be spread over any number of
files and micro-batches: each micro-batch decides the batches it touches over
all their records so far (see :func:`runlens.plans.publish.append_batches`).
After a stop, the checkpoint resumes at the first unfinished micro-batch, and
replaying it rewrites its own parts, so nothing is lost or appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runlens import schemas
from runlens.plans import publish
from runlens.sources.tables import LogStore


def start_ingest(spark: SparkSession, landing_source: str, store: LogStore, checkpoint: str,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None,
                 ingested_at=None) -> StreamingQuery:
    """Start (or resume) the landing stream into ``store``."""
    reader = spark.readStream.schema(schemas.LANDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(landing_source)

    def sink(batch: DataFrame, epoch: int) -> None:
        publish.append_batches(store, batch, f"epoch-{epoch:012d}", ingested_at)

    return (stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 minutes"}))
            .start())
