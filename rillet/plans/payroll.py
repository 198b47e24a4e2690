"""Payroll jobs over the salary feed and its exclusion list: the current payroll,
the history of every employee's record, restated averages and traced listings.

``seq`` is the arrival order of records and rows sharing it are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import band
from ..operators.joins import exclude, maybe_broadcast
from ..operators.records import latest_per_key
from ..operators.scan import Agg, running, scan_layout
from ..operators.windows import micros, to_timestamp_us, window_start
from ..session import cut_lineage
from ..sources.tables import read_table
from .salary import banded_salaries, quarantine_reason, salary_arrivals

HOUR_US = 3_600_000_000
RECORD = ("gender", "age", "salary")


def payroll_current_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount, total, mean and median salary per band and gender, from each employee's latest usable record.

    Employees on the exclusion list are left out. Copies of a record cannot change
    which one is latest, so they need no removal.
    """
    feed = read_table(spark, base_dir, "salary_feed").select("seq", "emp_id", *RECORD)
    usable = exclude(feed.filter(quarantine_reason().isNull()), read_table(spark, base_dir, "salary_faults"), ["emp_id"])
    current = latest_per_key(usable, "emp_id", "seq", RECORD)
    total = F.sum(F.col("salary").cast("bigint"))
    return current.groupBy(band("age").alias("band"), "gender").agg(
        F.count(F.lit(1)).alias("employees"), total.alias("total_salary"),
        (total.cast("double") / F.count(F.lit(1))).alias("avg_salary"), F.median("salary").alias("median_salary"))


PAYROLL_CURRENT_BY_BAND_SQL = """
WITH u AS (SELECT DISTINCT seq, emp_id, gender, age, salary FROM salary_feed
           WHERE gender IN ('Female', 'Male') AND age BETWEEN 14 AND 100 AND salary > 0
             AND emp_id NOT IN (SELECT emp_id FROM salary_faults)),
c AS (SELECT * FROM u QUALIFY ROW_NUMBER() OVER (PARTITION BY emp_id ORDER BY seq DESC) = 1)
SELECT CASE WHEN age < 18 THEN 'child' WHEN age < 30 THEN 'adult' WHEN age < 50 THEN 'middle' ELSE 'old' END AS band,
  gender, COUNT(*) AS employees, CAST(SUM(salary) AS BIGINT) AS total_salary,
  CAST(SUM(salary) AS DOUBLE) / COUNT(*) AS avg_salary, CAST(MEDIAN(salary) AS DOUBLE) AS median_salary
FROM c GROUP BY ALL
"""


# --- history of records ------------------------------------------------------------

def _as_versions(records: DataFrame) -> DataFrame:
    """Each record as a version of its own, before equal neighbours are joined."""
    return records.select("emp_id", F.lit(None).cast("bigint").alias("version_no"), F.col("seq").alias("from_seq"), *RECORD,
                          F.col("arrived_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
                          F.lit(1).cast("bigint").alias("record_count"), F.col("seq").alias("last_seq"))


def _join_versions(parts: DataFrame, width: int | None = None) -> DataFrame:
    """Number the versions of each employee, joining neighbours in ``from_seq`` order with equal fields.

    The first part of an employee keeps its number if it has one.
    """
    layout = {"width": width or scan_layout(parts, "from_seq")["width"]}
    fields = F.struct(*RECORD)
    before = running(parts, ["emp_id"], ["from_seq"],
                     [Agg("_before", "max", F.struct(F.col("from_seq").alias("o"), fields.alias("fields")))],
                     exclusive=True, **layout)
    step = (F.when(F.col("_before").isNull(), F.coalesce("version_no", F.lit(1)))
            .when(fields.eqNullSafe(F.col("_before.fields")), 0).otherwise(1).cast("bigint"))
    stepped = cut_lineage(before.withColumn("_step", step).drop("_before", "version_no"))
    numbered = running(stepped, ["emp_id"], ["from_seq"], [Agg("version_no", "sum", F.col("_step"))], **layout)
    versions = numbered.groupBy("emp_id", "version_no").agg(
        F.min("from_seq").alias("from_seq"), *[F.min_by(c, "from_seq").alias(c) for c in RECORD],
        F.min_by("valid_from", "from_seq").alias("valid_from"), F.sum("record_count").alias("record_count"),
        F.max("last_seq").alias("last_seq"))
    ends = versions.select("emp_id", (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to"))
    return versions.join(ends, ["emp_id", "version_no"], "left").select(
        "emp_id", "version_no", "from_seq", *RECORD, "valid_from", "valid_to", "record_count", "last_seq")


def merge_salary_history(history: DataFrame | None, records: DataFrame) -> DataFrame:
    """The history table after a batch of feed ``records``; batches come in ``seq`` order.

    Only versions still open are read against the batch; closed ones stay as they
    are. Records at or below an employee's ``last_seq`` were applied before and are
    skipped, so applying a batch again changes nothing.
    """
    batch = _as_versions(records.select("seq", "emp_id", *RECORD, "arrived_at").distinct())
    if history is None:
        return _join_versions(batch)
    still_open = history.filter(F.col("valid_to").isNull())
    applied = still_open.select("emp_id", F.col("last_seq").alias("_applied"))
    fresh = (batch.join(applied, "emp_id", "left")
             .filter(F.col("_applied").isNull() | (F.col("from_seq") > F.col("_applied"))).drop("_applied"))
    return history.filter(F.col("valid_to").isNotNull()).unionByName(_join_versions(still_open.unionByName(fresh)))


def emp_salary_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each employee's record with the period in which it was current.

    :func:`merge_salary_history` keeps the same table up to date batch by batch.
    """
    return merge_salary_history(None, read_table(spark, base_dir, "salary_feed")).drop("last_seq")


EMP_SALARY_HISTORY_SQL = """
WITH f AS (SELECT DISTINCT * FROM salary_feed),
p AS (SELECT *, LAG({'g': gender, 'a': age, 's': salary}) OVER w AS b, ROW_NUMBER() OVER w AS rn FROM f
      WINDOW w AS (PARTITION BY emp_id ORDER BY seq)),
n AS (SELECT *, SUM(CASE WHEN rn = 1 OR gender IS DISTINCT FROM b.g OR age IS DISTINCT FROM b.a
                           OR salary IS DISTINCT FROM b.s THEN 1 ELSE 0 END)
        OVER (PARTITION BY emp_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS version_no FROM p),
v AS (SELECT emp_id, version_no, MIN(seq) AS from_seq, COUNT(*) AS record_count FROM n GROUP BY ALL)
SELECT v.emp_id, v.version_no, v.from_seq, f.gender, f.age, f.salary, f.arrived_at AS valid_from,
  LEAD(f.arrived_at) OVER (PARTITION BY v.emp_id ORDER BY v.version_no) AS valid_to, v.record_count
FROM v JOIN f ON f.seq = v.from_seq
"""


# --- exclusions that came late -------------------------------------------------------

def band_hourly_salary_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published hourly averages per band that later exclusions changed, with the corrected average.

    A record was published unless its employee was listed by then; a published
    record is withdrawn when a listing of its employee follows. Only an employee's
    earliest listing decides both.
    """
    feed = banded_salaries(spark, base_dir, ("emp_id", "arrived_at"))
    listed = read_table(spark, base_dir, "salary_faults").groupBy("emp_id").agg(F.min("listed_at").alias("_listed"))
    published = feed.join(maybe_broadcast(listed), "emp_id", "left").filter(
        F.col("_listed").isNull() | (F.col("_listed") > F.col("arrived_at")))
    salary, withdrawn = F.col("salary").cast("bigint"), F.col("_listed").isNotNull()
    hours = published.groupBy("band", window_start(micros("arrived_at"), HOUR_US).alias("_hour")).agg(
        F.count(F.lit(1)).alias("published_count"), F.sum(salary).cast("double").alias("_all"),
        F.count_if(withdrawn).alias("withdrawn_count"), F.sum(F.when(~withdrawn, salary)).cast("double").alias("_kept"))
    remaining = F.col("published_count") - F.col("withdrawn_count")
    return hours.filter(F.col("withdrawn_count") > 0).select(
        "band", to_timestamp_us(F.col("_hour")).alias("hour_start"), "published_count",
        (F.col("_all") / F.col("published_count")).alias("published_avg"), "withdrawn_count",
        F.when(remaining > 0, F.col("_kept") / F.nullif(remaining, F.lit(0))).alias("restated_avg"))


BAND_HOURLY_SALARY_RESTATEMENT_SQL = """
WITH f AS (SELECT DISTINCT * FROM salary_feed WHERE age IS NOT NULL AND salary IS NOT NULL),
p AS (SELECT *, EXISTS (SELECT 1 FROM salary_faults l WHERE l.emp_id = f.emp_id AND l.listed_at > f.arrived_at) AS gone
      FROM f WHERE NOT EXISTS (SELECT 1 FROM salary_faults l WHERE l.emp_id = f.emp_id AND l.listed_at <= f.arrived_at))
SELECT CASE WHEN age < 18 THEN 'child' WHEN age < 30 THEN 'adult' WHEN age < 50 THEN 'middle' ELSE 'old' END AS band,
  date_trunc('hour', arrived_at) AS hour_start, COUNT(*) AS published_count, AVG(salary) AS published_avg,
  COUNT(*) FILTER (gone) AS withdrawn_count, AVG(salary) FILTER (NOT gone) AS restated_avg
FROM p GROUP BY ALL HAVING COUNT(*) FILTER (gone) > 0
"""


def _traced_fields(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}{c}") for c in RECORD]


def salary_fault_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each exclusion listing with the employee's latest arrival at or before it, and how many came later.

    Records and listings of an employee are scanned together in time order, so an
    employee with many of both never produces all their pairs.
    """
    faults = read_table(spark, base_dir, "salary_faults")
    listed = maybe_broadcast(faults.select("emp_id").distinct())
    feed = salary_arrivals(spark, base_dir).join(listed, "emp_id", "left_semi")
    # Twice the time, plus one for listings: records of the same instant come first.
    records = feed.select("emp_id", (micros("arrived_at") * 2).alias("_at"),
                          F.struct("arrived_at", "seq", *RECORD).alias("_record"))
    listings = faults.select("emp_id", (micros("listed_at") * 2 + 1).alias("_at"), "fault_id", "listed_at", *RECORD)
    scanned = running(records.unionByName(listings, allowMissingColumns=True), ["emp_id"], ["_at"],
                      [Agg("_traced", "max", F.col("_record")),
                       Agg("_earlier", "sum", F.col("_record").isNotNull().cast("bigint"))])
    totals = feed.groupBy("emp_id").agg(F.count(F.lit(1)).alias("_records"))
    traced = scanned.filter(F.col("fault_id").isNotNull()).join(totals, "emp_id", "left")
    same = F.struct(*RECORD).eqNullSafe(F.struct(*_traced_fields("_traced.")))
    return traced.select(
        "fault_id", "emp_id", "listed_at", F.col("_traced.seq").alias("seq"), F.col("_traced.arrived_at").alias("arrived_at"),
        F.col("_traced.salary").alias("feed_salary"), F.when(F.col("_traced").isNotNull(), same).alias("same_record"),
        (F.coalesce("_records", F.lit(0)) - F.col("_earlier")).cast("bigint").alias("later_records"))


SALARY_FAULT_TRACE_SQL = """
WITH f AS (SELECT DISTINCT * FROM salary_feed),
j AS (SELECT l.fault_id, MAX({'t': f.arrived_at, 'seq': f.seq}) FILTER (f.arrived_at <= l.listed_at).seq AS seq,
        COUNT(*) FILTER (f.arrived_at > l.listed_at) AS later_records
      FROM salary_faults l LEFT JOIN f ON f.emp_id = l.emp_id GROUP BY l.fault_id)
SELECT l.fault_id, l.emp_id, l.listed_at, j.seq, f.arrived_at, f.salary AS feed_salary,
  CASE WHEN j.seq IS NOT NULL THEN l.gender IS NOT DISTINCT FROM f.gender AND l.age IS NOT DISTINCT FROM f.age
    AND l.salary IS NOT DISTINCT FROM f.salary END AS same_record, j.later_records
FROM salary_faults l JOIN j ON j.fault_id = l.fault_id LEFT JOIN f ON f.seq = j.seq
"""
