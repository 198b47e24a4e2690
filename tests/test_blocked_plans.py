"""Jobs give the same answers when their scans are cut into many small blocks."""

import pytest

import rillet.operators.scan as scan
from rillet.plans import keyed, messages, salary, ticks
from tests.compare import diff, duck_connection

CASES = [
    (salary, "gender_salary_running_stats"), (salary, "band_salary_running_avg"),
    (salary, "salary_exclude_number_by_gender"), (salary, "gender_band_running_counts"),
    (keyed, "key_running_sum"), (keyed, "key_running_sum_idle_reset"), (keyed, "key_batch20_value_list"),
    (keyed, "key_session_dynamic_gap"), (ticks, "tick_tumbling_sum_5s"), (ticks, "tick_session_sum_1s"),
    (ticks, "tick_window_count_3_purge"), (messages, "line_count_r_prefix"),
]


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(scan, "TARGET_BLOCK_ROWS", 97)


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_many_blocks_match_sql(spark, sf_mid, small_blocks, mod, name):
    layout = scan.scan_layout(spark.read.parquet(f"{sf_mid}/salary_feed.parquet"), "seq")
    assert layout["width"] < 20_000
    problem = diff(getattr(mod, name)(spark, sf_mid), duck_connection(sf_mid), getattr(mod, name.upper() + "_SQL"))
    assert problem is None, problem
