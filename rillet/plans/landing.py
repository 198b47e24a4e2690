"""Jobs over landed comma-separated text files: typed parsing with quarantine, and
the salary, marks and site jobs run straight from the landed lines.

Each landed line carries its ``file_name`` and 1-based ``line_no``; the kind of
a file is the folder after ``landing/``. Parsing rules are in
:mod:`rillet.functions.parse`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import band, route
from ..functions.parse import clean_line, parse_fields, split_fields, typed_fields
from ..operators.joins import join_one_to_many
from ..operators.scan import TARGET_BLOCK_ROWS, Agg, running
from ..session import cut_lineage
from ..sources.tables import read_table

# Field layout of each kind of landed file: (name, type) by position.
LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "salary": [("emp_id", "string"), ("gender", "string"), ("age", "int"), ("salary", "int")],
    "marks": [("name", "string"), ("roll_no", "bigint"), ("marks", "int")],
    "zones": [("site_id", "bigint"), ("timezone", "string")],
    "codes": [("site_id", "bigint"), ("code", "string")],
    "ticks": [("epoch_ms", "bigint"), ("value", "int")],
    "keyed": [("key_id", "bigint"), ("value", "bigint")],
}


def landed_lines(spark: SparkSession, base_dir: str, kind: str | None = None) -> DataFrame:
    """Landed lines, optionally only those of one kind of file."""
    lines = read_table(spark, base_dir, "landing_lines")
    return lines if kind is None else lines.filter(F.col("file_name").startswith(f"landing/{kind}/"))


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", split_fields(clean_line("line")))


def parse_kind(lines: DataFrame, kind: str) -> DataFrame:
    """``file_name``, ``line_no``, ``good`` and the typed fields of ``kind`` (null when bad)."""
    good, typed = typed_fields(F.col("_fields"), LAYOUTS[kind])
    return _split(lines).select("file_name", "line_no", good.alias("good"),
                                *[col.alias(name) for name, col in typed.items()])


def quarantine(lines: DataFrame, kind: str) -> DataFrame:
    """Bad lines of ``kind`` with their raw text, for the quarantine table."""
    good, _ = parse_fields(F.col("line"), LAYOUTS[kind])
    return lines.filter(~good).select("file_name", "line_no", "line")


def landing_salary_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed salary records from landed salary lines, with a ``good`` flag."""
    return parse_kind(landed_lines(spark, base_dir, "salary"), "salary")


def landing_marks_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed marksheet entries from landed marks lines, with a ``good`` flag."""
    return parse_kind(landed_lines(spark, base_dir, "marks"), "marks")


def landing_zones_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed site time zones from landed zone lines, with a ``good`` flag."""
    return parse_kind(landed_lines(spark, base_dir, "zones"), "zones")


def landing_codes_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed site codes from landed code lines, with a ``good`` flag."""
    return parse_kind(landed_lines(spark, base_dir, "codes"), "codes")


def landing_ticks_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed event ticks from landed tick lines, with the event time as a timestamp."""
    parsed = parse_kind(landed_lines(spark, base_dir, "ticks"), "ticks")
    # Timestamps are 64-bit microseconds; a later or earlier millisecond has no event time.
    fits = F.col("epoch_ms").between(-(2 ** 63 // 1000), 2 ** 63 // 1000 - 1)
    return parsed.withColumn("event_time", F.when(fits, F.timestamp_millis("epoch_ms")))


def landing_keyed_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed keyed readings from landed key,value lines, with a ``good`` flag."""
    return parse_kind(landed_lines(spark, base_dir, "keyed"), "keyed")


def _good_any_kind(kind: Column) -> Column:
    expr = None
    for name in LAYOUTS:
        good, _ = typed_fields(F.col("_fields"), LAYOUTS[name])
        expr = F.when(kind == name, good) if expr is None else expr.when(kind == name, good)
    return expr.otherwise(F.lit(False))


def landing_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: its kind, line count, good and bad lines, and largest line number."""
    lines = landed_lines(spark, base_dir)
    kind = F.split(F.col("file_name"), "/").getItem(1)
    flagged = _split(lines).select("file_name", "line_no", kind.alias("kind"),
                                   _good_any_kind(kind).cast("int").alias("_good"))
    summary = flagged.groupBy("file_name", "kind").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("_good").cast("bigint").alias("good_count"),
        F.max("line_no").alias("max_line_no"))
    return summary.select("file_name", "kind", "line_count", "good_count",
                          (F.col("line_count") - F.col("good_count")).alias("bad_count"), "max_line_no")


# --- jobs straight from landed lines -----------------------------------------

def file_starts(lines: DataFrame) -> DataFrame:
    """Per ``file_name``, the number of lines in the files before it (``_start``), in name order."""
    files = lines.groupBy("file_name").agg(F.max("line_no").alias("_lines"))
    # The ids rise over the sorted partitions; the cut keeps them fixed while the scan reads them twice.
    numbered = cut_lineage(files.repartitionByRange("file_name").sortWithinPartitions("file_name")
                           .withColumn("_file", F.monotonically_increasing_id()))
    return (running(numbered, [], ["_file"], [Agg("_before", "sum", F.col("_lines"))], exclusive=True)
            .select("file_name", F.coalesce("_before", F.lit(0)).alias("_start")))


def _good(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    return parse_kind(landed_lines(spark, base_dir, kind), kind).filter("good").drop("good")


def landing_marks_route_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good landed marks lines with their route (distinction, pass or fail)."""
    marks = _good(spark, base_dir, "marks")
    return marks.select("file_name", "line_no", "name", "roll_no", "marks", route("marks").alias("route"))


def running_band_salaries(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, band, total, lines`` after every good one of the salary ``lines``.

    Lines are in file order, then line order, numbered through over all files, so
    one large file and many small ones are both spread evenly over tasks.
    """
    good = parse_kind(lines, "salary").filter("good")
    rows = good.select("file_name", "line_no", band("age").alias("band"), "salary").join(file_starts(lines), "file_name")
    return running(rows.withColumn("_position", F.col("_start") + F.col("line_no")), ["band"], ["_position"],
                   [Agg("total", "sum", F.col("salary").cast("bigint")), Agg("lines", "sum", F.lit(1).cast("bigint"))],
                   width=TARGET_BLOCK_ROWS).select("file_name", "line_no", "band", "total", "lines")


def landing_salary_band_running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running average salary of each age band after every good landed salary line.

    :func:`rillet.streaming.landing.start_salary_average_stream` does the same while files land.
    """
    return running_band_salaries(landed_lines(spark, base_dir, "salary")).select(
        "file_name", "line_no", "band", (F.col("total").cast("double") / F.col("lines")).alias("running_avg"))


def landing_site_join_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join of good landed zone lines with good landed code lines on ``site_id``."""
    zones = _good(spark, base_dir, "zones").select("site_id", "timezone")
    codes = _good(spark, base_dir, "codes").select("site_id", "code")
    return join_one_to_many(zones, codes, ["site_id"], "full").select("site_id", "timezone", "code")


# --- expected-result SQL ----------------------------------------------------------

_CLEAN_SQL = (r"string_split(regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), "
              r"',+$', ''), ',')")


def _int_sql(field: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '-?[0-9]+') THEN TRY_CAST({field} AS {sql_type}) END"


def _parse_sql(kind: str, extra: str = "") -> str:
    layout = LAYOUTS[kind]
    typed, checks = [], [f"len(f) >= {len(layout)}"]
    for i, (name, kind_type) in enumerate(layout, start=1):
        if kind_type == "string":
            typed.append((name, f"f[{i}]"))
        else:
            expr = _int_sql(f"f[{i}]", "INTEGER" if kind_type == "int" else "BIGINT")
            typed.append((name, expr))
            checks.append(f"({expr}) IS NOT NULL")
    good = " AND ".join(checks)
    cols = ", ".join(f"CASE WHEN good THEN {name} END AS {name}" for name, _ in typed)
    inner = ", ".join(f"{expr} AS {name}" for name, expr in typed)
    return (f"WITH l AS (SELECT file_name, line_no, {_CLEAN_SQL} AS f FROM landing_lines "
            f"WHERE starts_with(file_name, 'landing/{kind}/')), "
            f"p AS (SELECT file_name, line_no, COALESCE({good}, false) AS good, {inner} FROM l) "
            f"SELECT file_name, line_no, good, {cols}{extra} FROM p")


LANDING_SALARY_PARSE_SQL = _parse_sql("salary")
LANDING_MARKS_PARSE_SQL = _parse_sql("marks")
LANDING_ZONES_PARSE_SQL = _parse_sql("zones")
LANDING_CODES_PARSE_SQL = _parse_sql("codes")
LANDING_KEYED_PARSE_SQL = _parse_sql("keyed")
LANDING_TICKS_PARSE_SQL = _parse_sql(
    "ticks", ", CASE WHEN good THEN make_timestamp(epoch_ms * 1000) END AS event_time")

LANDING_FILE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT file_name, '{kind}' AS kind, COUNT(*) AS line_count, "
    f"CAST(SUM(CASE WHEN good THEN 1 ELSE 0 END) AS BIGINT) AS good_count, "
    f"CAST(COUNT(*) - SUM(CASE WHEN good THEN 1 ELSE 0 END) AS BIGINT) AS bad_count, MAX(line_no) AS max_line_no "
    f"FROM ({_parse_sql(kind)}) q JOIN (SELECT file_name, line_no FROM landing_lines) USING (file_name, line_no) "
    f"GROUP BY file_name" for kind in LAYOUTS)

LANDING_MARKS_ROUTE_SPLIT_SQL = (
    f"SELECT file_name, line_no, name, roll_no, marks, CASE WHEN marks >= 75 THEN 'distinction' "
    f"WHEN marks >= 33 THEN 'pass' ELSE 'fail' END AS route FROM ({_parse_sql('marks')}) q WHERE good")

LANDING_SALARY_BAND_RUNNING_AVG_SQL = (
    f"WITH g AS (SELECT file_name, line_no, salary, CASE WHEN age < 18 THEN 'child' WHEN age < 30 THEN 'adult' "
    f"WHEN age < 50 THEN 'middle' ELSE 'old' END AS band FROM ({_parse_sql('salary')}) q WHERE good) "
    f"SELECT file_name, line_no, band, CAST(SUM(salary) OVER w AS DOUBLE) / COUNT(*) OVER w AS running_avg FROM g "
    f"WINDOW w AS (PARTITION BY band ORDER BY file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")

LANDING_SITE_JOIN_FULL_SQL = (
    f"SELECT COALESCE(z.site_id, c.site_id) AS site_id, z.timezone, c.code "
    f"FROM (SELECT * FROM ({_parse_sql('zones')}) q WHERE good) z "
    f"FULL OUTER JOIN (SELECT * FROM ({_parse_sql('codes')}) q WHERE good) c ON z.site_id = c.site_id")
