"""Jobs over the salary feed: bands, running statistics, windows and exclusions.

Every job first drops redelivered copies (rows sharing ``seq``); ``seq`` is the
arrival order and ``arrived_at`` the processing time of a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import band
from ..operators.joins import exclude, exclude_as_of
from ..operators.records import drop_copies, latest_per_key
from ..operators.scan import Agg, scan_layout, row_number, running
from ..operators.sessions import Partial, gap_sessions
from ..operators.windows import micros, sliding, to_timestamp_us, tumbling
from ..sources.tables import read_table

SECOND_US = 1_000_000
BANDS = ("child", "adult", "middle", "old")


def salary_arrivals(spark: SparkSession, base_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The salary feed with each arrival once, limited to ``columns`` (``seq`` always kept).

    Rows sharing ``seq`` are copies, so removing copies after the projection is
    exact and shuffles only the columns a job reads.
    """
    feed = read_table(spark, base_dir, "salary_feed")
    if columns:
        feed = feed.select("seq", *[c for c in columns if c != "seq"])
    return drop_copies(feed, "seq")


def seq_layout(spark: SparkSession, base_dir: str) -> dict[str, int]:
    """Block layout of ``seq`` for the ordered scans, measured on the raw feed."""
    return scan_layout(read_table(spark, base_dir, "salary_feed"), "seq")


def banded_salaries(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Arrivals with age and salary present, labelled with their age band."""
    feed = salary_arrivals(spark, base_dir, ("age", "salary", *extra)).filter(F.col("age").isNotNull() & F.col("salary").isNotNull())
    return feed.withColumn("band", band("age"))


# --- running and final band averages ---------------------------------------

def band_salary_running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running average salary of each age band after every arrival, in ``seq`` order."""
    rows = banded_salaries(spark, base_dir).select("seq", "band", "salary")
    scanned = running(rows, ["band"], ["seq"],
                      [Agg("_sum", "sum", F.col("salary").cast("bigint")), Agg("_n", "sum", F.lit(1).cast("bigint"))],
                      **seq_layout(spark, base_dir))
    return scanned.select("seq", "band", (F.col("_sum").cast("double") / F.col("_n")).alias("running_avg"))


BAND_SALARY_RUNNING_AVG_SQL = """
WITH f AS (SELECT DISTINCT * FROM salary_feed WHERE age IS NOT NULL AND salary IS NOT NULL),
b AS (SELECT seq, salary, CASE WHEN age < 18 THEN 'child' WHEN age < 30 THEN 'adult'
        WHEN age < 50 THEN 'middle' ELSE 'old' END AS band FROM f)
SELECT seq, band,
  CAST(SUM(salary) OVER w AS DOUBLE) / COUNT(*) OVER w AS running_avg
FROM b
WINDOW w AS (PARTITION BY band ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def band_salary_final_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final average salary and record count per age band."""
    rows = banded_salaries(spark, base_dir)
    return rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.sum(F.col("salary").cast("bigint")).cast("double") / F.count(F.lit(1))).alias("avg_salary"))


BAND_SALARY_FINAL_AVG_SQL = """
WITH f AS (SELECT DISTINCT * FROM salary_feed WHERE age IS NOT NULL AND salary IS NOT NULL),
b AS (SELECT salary, CASE WHEN age < 18 THEN 'child' WHEN age < 30 THEN 'adult'
        WHEN age < 50 THEN 'middle' ELSE 'old' END AS band FROM f)
SELECT band, COUNT(*) AS row_count, CAST(SUM(salary) AS DOUBLE) / COUNT(*) AS avg_salary
FROM b GROUP BY band
"""


def band_salary_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile salary per band with exact counts.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    rank error stays below ``n / accuracy`` with bounded memory per band.
    """
    rows = banded_salaries(spark, base_dir)
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return (rows.groupBy("band").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
            .select("band", "row_count", F.col("_q")[0].cast("int").alias("p50_salary"),
                    F.col("_q")[1].cast("int").alias("p90_salary")))


def band_every_5th_cumulative_avg(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Cumulative band average each time a band's row count reaches a multiple of ``n``."""
    rows = banded_salaries(spark, base_dir).select("seq", "band", "salary")
    scanned = running(rows, ["band"], ["seq"],
                      [Agg("row_count", "sum", F.lit(1).cast("bigint")),
                       Agg("_sum", "sum", F.col("salary").cast("bigint"))], **seq_layout(spark, base_dir))
    return (scanned.filter(F.col("row_count") % n == 0)
            .select("band", "row_count", (F.col("_sum").cast("double") / F.col("row_count")).alias("avg_salary"),
                    F.col("seq").alias("last_seq")))


BAND_EVERY_5TH_CUMULATIVE_AVG_SQL = """
WITH f AS (SELECT DISTINCT * FROM salary_feed WHERE age IS NOT NULL AND salary IS NOT NULL),
b AS (SELECT seq, salary, CASE WHEN age < 18 THEN 'child' WHEN age < 30 THEN 'adult'
        WHEN age < 50 THEN 'middle' ELSE 'old' END AS band FROM f),
r AS (SELECT band, seq, COUNT(*) OVER w AS row_count, SUM(salary) OVER w AS s FROM b
      WINDOW w AS (PARTITION BY band ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT band, row_count, CAST(s AS DOUBLE) / row_count AS avg_salary, seq AS last_seq
FROM r WHERE row_count % 5 = 0
"""


# --- processing-time windows per band ----------------------------------------

def _window_stats():
    return [(F.sum(F.col("salary").cast("bigint")).cast("double") / F.count(F.lit(1))).alias("avg_salary"),
            F.count(F.lit(1)).alias("row_count")]


def _window_output(df: DataFrame) -> DataFrame:
    return df.select("band", to_timestamp_us(F.col("window_start")).alias("window_start"),
                     to_timestamp_us(F.col("window_end")).alias("window_end"), "avg_salary", "row_count")


def band_arrival_tumbling_2s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average salary and count per band in 2-second windows of replayed arrival time."""
    rows = banded_salaries(spark, base_dir, ("arrived_at",))
    return _window_output(tumbling(rows, ["band"], micros("arrived_at"), 2 * SECOND_US, _window_stats()))


BAND_ARRIVAL_TUMBLING_2S_SQL = """
WITH f AS (SELECT DISTINCT * FROM salary_feed WHERE age IS NOT NULL AND salary IS NOT NULL),
b AS (SELECT salary, epoch_us(arrived_at) AS t, CASE WHEN age < 18 THEN 'child' WHEN age < 30 THEN 'adult'
        WHEN age < 50 THEN 'middle' ELSE 'old' END AS band FROM f),
w AS (SELECT band, salary, t - (((t % 2000000) + 2000000) % 2000000) AS ws FROM b)
SELECT band, make_timestamp(ws) AS window_start, make_timestamp(ws + 2000000) AS window_end,
  CAST(SUM(salary) AS DOUBLE) / COUNT(*) AS avg_salary, COUNT(*) AS row_count
FROM w GROUP BY band, ws
"""


def band_arrival_sliding_2s_1s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average salary and count per band in 2-second windows sliding every second."""
    rows = banded_salaries(spark, base_dir, ("arrived_at",))
    return _window_output(sliding(rows, ["band"], micros("arrived_at"), 2 * SECOND_US, SECOND_US,
                                  _window_stats()))


BAND_ARRIVAL_SLIDING_2S_1S_SQL = """
WITH f AS (SELECT DISTINCT * FROM salary_feed WHERE age IS NOT NULL AND salary IS NOT NULL),
b AS (SELECT salary, epoch_us(arrived_at) AS t, CASE WHEN age < 18 THEN 'child' WHEN age < 30 THEN 'adult'
        WHEN age < 50 THEN 'middle' ELSE 'old' END AS band FROM f),
w AS (SELECT band, salary, t - (((t % 1000000) + 1000000) % 1000000) - k * 1000000 AS ws
      FROM b, (VALUES (0), (1)) AS s(k))
SELECT band, make_timestamp(ws) AS window_start, make_timestamp(ws + 2000000) AS window_end,
  CAST(SUM(salary) AS DOUBLE) / COUNT(*) AS avg_salary, COUNT(*) AS row_count
FROM w GROUP BY band, ws
"""


def band_arrival_session_1s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average salary and count per band and arrival session; a 1-second silence closes a session."""
    rows = banded_salaries(spark, base_dir, ("arrived_at",))
    t = micros("arrived_at")
    sessions = gap_sessions(rows, ["band"], t, t + F.lit(SECOND_US), SECOND_US,
                            [Partial("_sum", "sum", F.col("salary").cast("bigint")),
                             Partial("row_count", "sum", F.lit(1).cast("bigint"))])
    return sessions.select("band", to_timestamp_us(F.col("session_start")).alias("window_start"),
                           to_timestamp_us(F.col("session_reach")).alias("window_end"),
                           (F.col("_sum").cast("double") / F.col("row_count")).alias("avg_salary"),
                           "row_count")


BAND_ARRIVAL_SESSION_1S_SQL = """
WITH f AS (SELECT DISTINCT * FROM salary_feed WHERE age IS NOT NULL AND salary IS NOT NULL),
b AS (SELECT seq, salary, epoch_us(arrived_at) AS t, CASE WHEN age < 18 THEN 'child' WHEN age < 30 THEN 'adult'
        WHEN age < 50 THEN 'middle' ELSE 'old' END AS band FROM f),
g AS (SELECT *, CASE WHEN t - LAG(t) OVER (PARTITION BY band ORDER BY t, seq) <= 1000000 THEN 0 ELSE 1 END AS st FROM b),
s AS (SELECT *, SUM(st) OVER (PARTITION BY band ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT band, make_timestamp(MIN(t)) AS window_start, make_timestamp(MAX(t) + 1000000) AS window_end,
  CAST(SUM(salary) AS DOUBLE) / COUNT(*) AS avg_salary, COUNT(*) AS row_count
FROM s GROUP BY band, sid
"""


def band_wallclock_tumbling_2s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average salary and count per band in 2-second windows of the machine clock.

    The clock is read when the record is processed; a batch run reads it once,
    so a whole batch lands in the window of that moment. The streaming form
    (:func:`rillet.streaming.jobs.band_wallclock_windows`) reads it per micro-batch.
    """
    rows = banded_salaries(spark, base_dir).withColumn("_now", micros(F.current_timestamp()))
    return _window_output(tumbling(rows, ["band"], F.col("_now"), 2 * SECOND_US, _window_stats()))


# --- per-gender running statistics -----------------------------------------

def _gender_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return (salary_arrivals(spark, base_dir, ("gender", "age", "salary"))
            .filter(F.col("gender").isNotNull() & F.col("salary").isNotNull()))


def gender_salary_running_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gender: running sum, min, max, min-by and max-by of salary, one row per arrival.

    Plain sum/min/max keep the age of the gender's first row; min-by and max-by
    return the earliest row holding the extreme, so ties go to the earlier row.
    """
    rows = _gender_rows(spark, base_dir)
    salary = F.col("salary")
    scanned = running(rows, ["gender"], ["seq"], [
        Agg("_first", "min", F.struct(F.col("seq").alias("o"), F.col("age").alias("v"))),
        Agg("sum_salary", "sum", salary.cast("bigint")),
        Agg("min_salary", "min", salary),
        Agg("max_salary", "max", salary),
        Agg("_min_by", "min", F.struct(salary.alias("s"), F.col("seq").alias("o"), F.col("age").alias("a"))),
        Agg("_max_by", "max", F.struct(salary.alias("s"), (-F.col("seq")).alias("o"), F.col("age").alias("a"))),
    ], **seq_layout(spark, base_dir))
    return scanned.select(
        "seq", "gender", F.col("_first.v").alias("first_age"), "sum_salary", "min_salary", "max_salary",
        F.col("_min_by.o").alias("min_by_seq"), F.col("_min_by.a").alias("min_by_age"),
        F.col("_min_by.s").alias("min_by_salary"),
        (-F.col("_max_by.o")).alias("max_by_seq"), F.col("_max_by.a").alias("max_by_age"),
        F.col("_max_by.s").alias("max_by_salary"))


GENDER_SALARY_RUNNING_STATS_SQL = """
WITH f AS (SELECT DISTINCT seq, gender, age, salary FROM salary_feed
           WHERE gender IS NOT NULL AND salary IS NOT NULL),
r AS (SELECT seq, gender,
    FIRST_VALUE(age) OVER (PARTITION BY gender ORDER BY seq) AS first_age,
    SUM(salary) OVER w AS sum_salary, MIN(salary) OVER w AS min_salary, MAX(salary) OVER w AS max_salary,
    MIN({'s': salary, 'o': seq, 'a': age}) OVER w AS mb,
    MAX({'s': salary, 'o': -seq, 'a': age}) OVER w AS xb
  FROM f WINDOW w AS (PARTITION BY gender ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, gender, first_age, CAST(sum_salary AS BIGINT) AS sum_salary, min_salary, max_salary,
  mb.o AS min_by_seq, mb.a AS min_by_age, mb.s AS min_by_salary,
  -xb.o AS max_by_seq, xb.a AS max_by_age, xb.s AS max_by_salary
FROM r
"""


def gender_salary_final_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gender: final count, sum, min, max, first age and earliest rows holding min and max."""
    rows = _gender_rows(spark, base_dir)
    salary = F.col("salary")
    return rows.groupBy("gender").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(salary.cast("bigint")).alias("sum_salary"),
        F.min(salary).alias("min_salary"),
        F.max(salary).alias("max_salary"),
        F.min(F.struct(F.col("seq"), F.col("age"))).getField("age").alias("first_age"),
        F.min(F.struct(salary.alias("s"), F.col("seq").alias("o"))).getField("o").alias("min_by_seq"),
        (-F.max(F.struct(salary.alias("s"), (-F.col("seq")).alias("o"))).getField("o")).alias("max_by_seq"))


GENDER_SALARY_FINAL_STATS_SQL = """
WITH f AS (SELECT DISTINCT seq, gender, age, salary FROM salary_feed
           WHERE gender IS NOT NULL AND salary IS NOT NULL)
SELECT gender, COUNT(*) AS row_count, CAST(SUM(salary) AS BIGINT) AS sum_salary,
  MIN(salary) AS min_salary, MAX(salary) AS max_salary,
  MIN({'o': seq, 'a': age}).a AS first_age,
  MIN({'s': salary, 'o': seq}).o AS min_by_seq,
  -MAX({'s': salary, 'o': -seq}).o AS max_by_seq
FROM f GROUP BY gender
"""


def gender_band_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gender, the running count of each age band after every arrival, as a map."""
    rows = (salary_arrivals(spark, base_dir, ("gender", "age"))
            .filter(F.col("gender").isNotNull() & F.col("age").isNotNull())
            .select("seq", "gender", band("age").alias("band")))
    scanned = running(rows, ["gender"], ["seq"],
                      [Agg(f"_n_{b}", "sum", F.when(F.col("band") == b, 1).otherwise(0).cast("bigint"))
                       for b in BANDS], **seq_layout(spark, base_dir))
    entries = F.array(*[F.struct(F.lit(b).alias("key"), F.col(f"_n_{b}").alias("value")) for b in BANDS])
    band_count = F.coalesce(*[F.when(F.col("band") == b, F.col(f"_n_{b}")) for b in BANDS])
    return scanned.select(
        "seq", "gender", "band", band_count.alias("band_count"),
        F.map_from_entries(F.filter(entries, lambda e: e["value"] > 0)).alias("band_counts"))


GENDER_BAND_RUNNING_COUNTS_SQL = """
WITH f AS (SELECT DISTINCT seq, gender, age FROM salary_feed WHERE gender IS NOT NULL AND age IS NOT NULL),
b AS (SELECT seq, gender, CASE WHEN age < 18 THEN 'child' WHEN age < 30 THEN 'adult'
        WHEN age < 50 THEN 'middle' ELSE 'old' END AS band FROM f),
r AS (SELECT seq, gender, band,
    SUM(CASE WHEN band = 'child' THEN 1 ELSE 0 END) OVER w AS c1,
    SUM(CASE WHEN band = 'adult' THEN 1 ELSE 0 END) OVER w AS c2,
    SUM(CASE WHEN band = 'middle' THEN 1 ELSE 0 END) OVER w AS c3,
    SUM(CASE WHEN band = 'old' THEN 1 ELSE 0 END) OVER w AS c4
  FROM b WINDOW w AS (PARTITION BY gender ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, gender, band,
  CAST(CASE band WHEN 'child' THEN c1 WHEN 'adult' THEN c2 WHEN 'middle' THEN c3 ELSE c4 END AS BIGINT) AS band_count,
  map_from_entries(list_filter([{'key': 'child', 'value': CAST(c1 AS BIGINT)}, {'key': 'adult', 'value': CAST(c2 AS BIGINT)},
                    {'key': 'middle', 'value': CAST(c3 AS BIGINT)}, {'key': 'old', 'value': CAST(c4 AS BIGINT)}],
                   lambda e: e.value > 0)) AS band_counts
FROM r
"""


# --- record tables and quarantine ------------------------------------------

def emp_latest_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current record per employee: the arrival with the largest ``seq``."""
    feed = salary_arrivals(spark, base_dir)
    return latest_per_key(feed, "emp_id", "seq", ["gender", "age", "salary", "arrived_at"], "revisions")


EMP_LATEST_RECORD_SQL = """
WITH f AS (SELECT DISTINCT * FROM salary_feed)
SELECT emp_id, seq, gender, age, salary, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
  COUNT(*) OVER (PARTITION BY emp_id) AS revisions
FROM f QUALIFY ROW_NUMBER() OVER (PARTITION BY emp_id ORDER BY seq DESC) = 1
"""

# Checks applied in order; the first failing one names the reason.
QUARANTINE_MIN_AGE = 14
QUARANTINE_MAX_AGE = 100
VALID_GENDERS = ("Female", "Male")


def quarantine_reason() -> "F.Column":
    """First failing check of a salary record, or null when it passes."""
    return (F.when(F.col("gender").isNull() | F.col("age").isNull() | F.col("salary").isNull(), "null_field")
            .when(~F.col("gender").isin(*VALID_GENDERS), "bad_gender")
            .when((F.col("age") < QUARANTINE_MIN_AGE) | (F.col("age") > QUARANTINE_MAX_AGE), "bad_age")
            .when(F.col("salary") <= 0, "bad_salary"))


def salary_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals that salary jobs cannot use as stated, with the first reason found."""
    feed = salary_arrivals(spark, base_dir, ("emp_id", "gender", "age", "salary"))
    return (feed.select("seq", "emp_id", quarantine_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


SALARY_FEED_QUARANTINE_SQL = """
WITH f AS (SELECT DISTINCT * FROM salary_feed),
r AS (SELECT seq, emp_id, CASE
    WHEN gender IS NULL OR age IS NULL OR salary IS NULL THEN 'null_field'
    WHEN gender NOT IN ('Female', 'Male') THEN 'bad_gender'
    WHEN age < 14 OR age > 100 THEN 'bad_age'
    WHEN salary <= 0 THEN 'bad_salary' END AS reason FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
"""


# --- exclusion lists --------------------------------------------------------

def _feed_fields(df: DataFrame) -> DataFrame:
    return df.select("seq", "emp_id", "gender", "age", "salary")


def salary_exclude_number_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop records of listed employees, then number survivors per gender in arrival order."""
    feed = salary_arrivals(spark, base_dir, ("emp_id", "gender", "age", "salary"))
    faults = read_table(spark, base_dir, "salary_faults")
    kept = exclude(feed, faults, ["emp_id"]).select("seq", "emp_id", "gender", "age", "salary")
    return row_number(kept, ["gender"], ["seq"], "n", **seq_layout(spark, base_dir))


SALARY_EXCLUDE_NUMBER_BY_GENDER_SQL = """
WITH f AS (SELECT DISTINCT seq, emp_id, gender, age, salary FROM salary_feed),
k AS (SELECT * FROM f WHERE emp_id NOT IN (SELECT emp_id FROM salary_faults WHERE emp_id IS NOT NULL))
SELECT seq, emp_id, gender, age, salary, ROW_NUMBER() OVER (PARTITION BY gender ORDER BY seq) AS n FROM k
"""


def salary_exclude_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop records of employees listed at or before the record's arrival; listings never expire."""
    feed = salary_arrivals(spark, base_dir)
    faults = read_table(spark, base_dir, "salary_faults")
    kept = exclude_as_of(feed, faults, "emp_id", "arrived_at", "listed_at")
    return kept.select("seq", "emp_id", "gender", "age", "salary", "arrived_at")


SALARY_EXCLUDE_AS_OF_SQL = """
WITH f AS (SELECT DISTINCT * FROM salary_feed)
SELECT seq, emp_id, gender, age, salary, make_timestamp(epoch_us(arrived_at)) AS arrived_at FROM f
WHERE NOT EXISTS (SELECT 1 FROM salary_faults l WHERE l.emp_id = f.emp_id AND l.listed_at <= f.arrived_at)
"""


def salary_exclude_as_of_number_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """As-of exclusion, then survivors numbered per gender in arrival order."""
    kept = _feed_fields(salary_exclude_as_of(spark, base_dir))
    return row_number(kept, ["gender"], ["seq"], "n", **seq_layout(spark, base_dir))


SALARY_EXCLUDE_AS_OF_NUMBER_BY_GENDER_SQL = """
WITH f AS (SELECT DISTINCT seq, emp_id, gender, age, salary, arrived_at FROM salary_feed),
k AS (SELECT * FROM f WHERE NOT EXISTS
      (SELECT 1 FROM salary_faults l WHERE l.emp_id = f.emp_id AND l.listed_at <= f.arrived_at))
SELECT seq, emp_id, gender, age, salary, ROW_NUMBER() OVER (PARTITION BY gender ORDER BY seq) AS n FROM k
"""


def salary_excluded_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of records removed by the exclusion list, with the listing that removed them."""
    feed = salary_arrivals(spark, base_dir, ("emp_id", "gender", "salary"))
    faults = read_table(spark, base_dir, "salary_faults")
    listings = faults.groupBy("emp_id").agg(F.min("fault_id").alias("first_fault_id"),
                                            F.count(F.lit(1)).alias("listings"))
    return feed.join(listings, "emp_id", "inner").select(
        "seq", "emp_id", "gender", "salary", "first_fault_id", "listings")


SALARY_EXCLUDED_ROWS_SQL = """
WITH f AS (SELECT DISTINCT seq, emp_id, gender, salary FROM salary_feed),
l AS (SELECT emp_id, MIN(fault_id) AS first_fault_id, COUNT(*) AS listings FROM salary_faults GROUP BY emp_id)
SELECT f.seq, f.emp_id, f.gender, f.salary, l.first_fault_id, l.listings FROM f JOIN l ON f.emp_id = l.emp_id
"""
