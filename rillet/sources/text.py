"""Line sources: text files, sockets and Kafka topics.

Every source yields one string column ``value`` per line or message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import maybe_broadcast


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A bounded set of lines from a file or folder."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a folder as a stream of lines."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket: a development source that cannot replay after a failure."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def kafka_options(servers: str, topic: str, starting_offsets: str | None = None) -> dict[str, str]:
    """Reader options for one topic; offsets default to the source's own default."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if starting_offsets:
        options["startingOffsets"] = starting_offsets
    return options


def kafka_lines(spark: SparkSession, servers: str, topic: str, starting_offsets: str | None = None) -> DataFrame:
    """Message values of a topic as UTF-8 strings, with partition and offset kept for ordering.

    Needs the Kafka connector on the classpath.
    """
    raw = spark.readStream.format("kafka").options(**kafka_options(servers, topic, starting_offsets)).load()
    return raw.select(F.col("value").cast("string").alias("value"), "partition", "offset")


def landed_file_lines(spark: SparkSession, path: str, relative_to: str | None = None, stream: bool = True,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of landed text files, with their file name and 1-based line number.

    Large files are read in splits. A final newline ends the last line rather than starting an
    empty one, and a carriage return before a newline stays on its line. A byte-order mark at the
    start of a file is no part of its first line.
    ``file_name`` is the file path, relative to ``relative_to`` when given. With
    ``stream=True`` new files of the folder arrive as micro-batches; their lines come with the
    ``split_start`` of their split, from which :func:`number_lines` numbers a micro-batch.
    """
    reader = (spark.readStream if stream else spark.read).format("text").option("lineSep", "\n")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    name = F.col("_metadata.file_path")
    if relative_to:
        name = F.regexp_replace(name, "^(file:/*(?=/))?" + _regex_escape(relative_to.rstrip("/") + "/"), "")
    lines = reader.load(path).select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("split_start"),
                                     F.col("value").alias("line"))
    return lines if stream else number_lines(lines)


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` for whole files read in splits; lines that have numbers already keep them.

    The lines of a split lie together in one task, so a line's number is its place there plus the lines of the
    file's earlier splits. Only one row per split is shuffled.
    """
    if "split_start" not in lines.columns:
        return lines
    placed = lines.withColumn("_row", F.monotonically_increasing_id())
    splits = placed.groupBy("file_name", "split_start").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    starts = splits.select("file_name", "split_start", (before + 1 - F.col("_first")).alias("_shift"))
    return placed.join(maybe_broadcast(starts), ["file_name", "split_start"]).select(
        "file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


def _regex_escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)
