"""Two streams with a table between them: excluding listed employees, then numbering who is left.

Exclusion keeps state per employee and numbering per gender, so they are jobs of
their own. The first one's file sink logs which files each micro-batch committed, and the second
reads only those. Either job may stop, fail and start again at any time, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.render import tuple_text
from ..sinks.text import write_lines
from ..sources.tables import stream_table
from .jobs import exclude_as_of_stream

AVAILABLE_NOW = {"availableNow": True}


def start_exclusion_job(feed: DataFrame, listings: DataFrame, table_path: str, checkpoint: str, *,
                        trigger: dict | None = None) -> StreamingQuery:
    """Write feed records to ``table_path`` unless their employee was listed by the time they arrived.

    Copies of a record are dropped. A listing must reach the job no later than the records it is to block.
    """
    kept = exclude_as_of_stream(feed.dropDuplicates(["seq"]), listings.select("emp_id", "listed_at"), "emp_id", "arrived_at", "listed_at")
    return (kept.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or AVAILABLE_NOW)).start())


def start_numbering_job(spark: SparkSession, table_path: str, path: str, checkpoint: str, *,
                        trigger: dict | None = None) -> StreamingQuery:
    """Number the records in the table of :func:`start_exclusion_job` per gender, without gaps, in ``seq`` order.

    Numbered records go to ``path/numbered`` and their text lines to ``path/lines``, one folder per
    micro-batch, which a repeated micro-batch overwrites. The table may still be missing.
    """
    from .state import running_stats_stream

    folder = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    stats = running_stats_stream(stream_table(spark, table_path, "salary_feed"), ["gender"], "seq", carry=["emp_id", "age", "salary"])
    numbered = stats.select("seq", "emp_id", "gender", "age", "salary", F.col("running_count").alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{path}/numbered/batch_id={batch_id}")
            write_lines(batch, tuple_text(tuple_text("emp_id", "gender", "age", "salary"), "n"), f"{path}/lines/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return (numbered.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or AVAILABLE_NOW)).start())
