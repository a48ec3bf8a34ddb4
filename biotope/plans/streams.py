"""Streaming jobs over the delivered record table.

Both keep their progress and their tables in a state folder, by default one in
the warehouse folder for each input. A repeated call reads only new files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from biotope.plans.inputs import Inputs
from biotope.sources.sinks import stream_state
from biotope.streaming.records import RecordStream, record_source

GRID = 1
FILES = "specimen_records*.parquet"


def record_stream_ingest(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Stream specimen_records into a first-arrival record table and return
    the table once the available input is consumed."""
    state = state or stream_state(spark, "records", base_dir)
    stream = RecordStream(record_source(spark, os.path.join(base_dir, FILES)), state)
    stream.run().awaitTermination()
    return stream.records().select("record_id", "batch_no", "loaded_at", "updated_on", "species")


def stream_presence_cells(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Stream specimen_records into species-by-cell presence on grid 1."""
    state = state or stream_state(spark, "presence", base_dir)
    stream = RecordStream(record_source(spark, os.path.join(base_dir, FILES)), state, Inputs(spark, base_dir).specs(GRID))
    stream.run().awaitTermination()
    return stream.presence()
