"""Landed text files as they arrive: parse each new file into a typed table and a
quarantine table, or route marks lines to per-route folders.

Outputs are written per micro-batch under ``batch=<id>`` with overwrite, so a
micro-batch replayed after a failure rewrites the same folder instead of
adding duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.labels import route
from ..functions.render import tuple_text
from ..plans.landing import LAYOUTS, parse_kind, quarantine, running_band_salaries
from ..session import cut_lineage
from ..sinks.text import write_lines
from ..sources.text import number_lines


def start_parse_stream(lines: DataFrame, kind: str, typed_path: str, quarantine_path: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse every arriving line of ``kind`` into ``typed_path`` and send bad lines to ``quarantine_path``."""
    fields = [name for name, _ in LAYOUTS[kind]]
    of_kind = lines.filter(lines.file_name.contains(f"landing/{kind}/") | ~lines.file_name.contains("landing/"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = number_lines(batch)
        parsed = parse_kind(batch, kind)
        parsed.filter("good").select("file_name", "line_no", *fields).write.mode("overwrite").parquet(
            f"{typed_path}/batch={batch_id}")
        quarantine(batch, kind).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")

    return (of_kind.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_marks_route_stream(lines: DataFrame, out_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Route every good arriving marks line to ``out_path/route=<route>/`` in one pass."""
    def write(batch: DataFrame, batch_id: int) -> None:
        good = parse_kind(number_lines(batch), "marks").filter("good").drop("good")
        routed = good.withColumn("route", route("marks"))
        routed.write.mode("overwrite").partitionBy("route").parquet(f"{out_path}/batch={batch_id}")

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_salary_average_stream(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running average salary of each age band after every good salary line, as files land.

    Files must land in the order of their names. ``path/averages`` gets the rows and ``path/lines`` their
    ``(band,average)`` text; ``path/totals`` carries each band's total from one micro-batch to the next.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sums = cut_lineage(running_band_salaries(cut_lineage(number_lines(batch))))
        held = batch.sparkSession.createDataFrame([], "band STRING, held_total BIGINT, held_lines BIGINT")
        if batch_id:
            held = batch.sparkSession.read.schema(held.schema).parquet(f"{path}/totals/batch_id={batch_id - 1}")
        total, count = (F.col(c) + F.coalesce(f"held_{c}", F.lit(0)) for c in ("total", "lines"))
        # One row per age band.
        rows = sums.join(F.broadcast(held), "band", "left").select(
            "file_name", "line_no", "band", (total.cast("double") / count).alias("running_avg"))
        rows.write.mode("overwrite").parquet(f"{path}/averages/batch_id={batch_id}")
        write_lines(rows, tuple_text("band", "running_avg"), f"{path}/lines/batch_id={batch_id}")
        latest = sums.groupBy("band").agg(F.max_by("total", "lines").alias("held_total"), F.max("lines").alias("held_lines"))
        (held.unionByName(latest).groupBy("band").agg(F.sum("held_total").alias("held_total"), F.sum("held_lines").alias("held_lines"))
         .write.mode("overwrite").parquet(f"{path}/totals/batch_id={batch_id}"))

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
