"""What consumers of the upper-casing relay's output topic receive, repeats included.

The relay reads messages, keeps those longer than five characters and publishes them
in upper case. After a failure it reads again from its last commit, so messages may be
published more than once and reach a partition after newer ones. The log of its
reads tells which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.records import drop_copies
from ..operators.scan import Agg, running, scan_layout
from ..sources.tables import read_table
from ..streaming.jobs import relay_batch


def message_relay_topic_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per published message: its place in its partition, which delivery it is, and whether it comes late.

    ``partition_offset`` counts the messages of a partition from 0. ``delivery_no`` is 1 when consumers see the
    message for the first time. ``is_out_of_order`` marks messages that follow a newer one in their partition.
    """
    texts = drop_copies(read_table(spark, base_dir, "messages"), "msg_id").select("msg_id", F.col("text").alias("value"))
    kept, _ = relay_batch(texts)
    reads = read_table(spark, base_dir, "relay_reads")
    published = reads.join(kept.select("msg_id", F.upper("value").alias("value")), "msg_id")
    numbered = running(published, ["partition_no"], ["read_id"],
                       [Agg("_place", "sum", F.lit(1).cast("bigint"))], **scan_layout(reads, "read_id"))
    placed = running(numbered, ["partition_no"], ["read_id"], [Agg("_newest", "max", F.col("msg_id"))],
                     exclusive=True, **scan_layout(reads, "read_id"))
    # A message is read again a few times at most.
    delivery = F.row_number().over(Window.partitionBy("msg_id").orderBy("read_id")).cast("bigint")
    return placed.select("partition_no", (F.col("_place") - 1).alias("partition_offset"), "read_id", "msg_id", "value",
                         delivery.alias("delivery_no"),
                         F.coalesce(F.col("msg_id") < F.col("_newest"), F.lit(False)).alias("is_out_of_order"))


MESSAGE_RELAY_TOPIC_DELIVERY_SQL = """
SELECT partition_no, ROW_NUMBER() OVER (PARTITION BY partition_no ORDER BY read_id) - 1 AS partition_offset, read_id, msg_id,
  upper(replace(text, 'ß', 'SS')) AS value, ROW_NUMBER() OVER (PARTITION BY msg_id ORDER BY read_id) AS delivery_no,
  COALESCE(msg_id < MAX(msg_id) OVER (PARTITION BY partition_no ORDER BY read_id ROWS BETWEEN UNBOUNDED PRECEDING
    AND 1 PRECEDING), false) AS is_out_of_order
FROM relay_reads JOIN (SELECT DISTINCT msg_id, text FROM messages WHERE length(text) > 5) USING (msg_id)
"""
