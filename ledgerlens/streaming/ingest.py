"""Incremental ingest of transaction export files into a typed table.

Export files land as line files (`source, file, line_no, line`). A stream
reads them one file per micro-batch, applies the 15-field validation of
`parse_transaction_lines`, and appends the typed rows with Spark's Parquet
file sink. The sink and the checkpoint together are exactly-once: the sink
records each committed micro-batch in its metadata log, a restart resumes
from the last committed offsets, and a batch query over the table folder
reads only committed files. Repeated lines stay repeated, as they sit at
different positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.schemas import EXPORT_LINE_SCHEMA
from ledgerlens.sources.export_lines import parse_transaction_lines


def ingest_transaction_files(spark: SparkSession, landing: str, table_dir: str, checkpoint_dir: str,
                             files_per_batch: int = 1) -> StreamingQuery:
    """Appends the kept lines of every landed file not yet ingested, then stops."""
    lines = (spark.readStream.schema(EXPORT_LINE_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing))
    query = (parse_transaction_lines(lines).writeStream
             .format("parquet")
             .outputMode("append")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start(table_dir))
    query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested transactions: `file, line_no, to_address, value, gas, gas_price, block_timestamp`."""
    return spark.read.parquet(table_dir)
