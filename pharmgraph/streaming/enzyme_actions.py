"""Incremental enzyme-action extraction with Structured Streaming.

New drug export records (Parquet files of ``drug_seq``, ``xml`` rows) land
in a folder over time.  The stream applies exactly the batch operators
(``parse_drugs`` → ``drug_enzyme_actions``) to each new file and appends the
rows to a Parquet table; the checkpoint folder records which files are done,
so a restarted job neither skips nor repeats a file.  Rows are independent,
so no state or watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pharmgraph.operators.drugs import drug_enzyme_actions
from pharmgraph.sources.drug_xml import parse_drugs
from pharmgraph.sources.tables import INPUT_SCHEMAS


def enzyme_action_stream(spark: SparkSession, landing_dir: str, max_files_per_batch: int = 100) -> DataFrame:
    """A streaming frame of enzyme-action rows from drug record files in ``landing_dir``."""
    drugs = (
        spark.readStream.schema(INPUT_SCHEMAS["drug_xml"])
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(landing_dir)
    )
    return drug_enzyme_actions(parse_drugs(drugs))


def run_enzyme_action_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    max_files_per_batch: int = 100,
) -> StreamingQuery:
    """Append extracted rows to ``out_dir``; with ``once`` process what has landed and stop.

    At most ``max_files_per_batch`` new files go into one micro-batch, so a
    large backlog is worked off in bounded steps.
    """
    writer = (
        enzyme_action_stream(spark, landing_dir, max_files_per_batch)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)
