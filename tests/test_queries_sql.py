"""Every job with expected-result SQL equals it on the small tables and on the odd tables."""

import importlib
import os

import pytest

from tests.compare import diff, duck_connection

MODULES = ["salary", "keyed", "ticks", "marks", "sites", "messages", "landing", "payroll", "feeds", "relay", "tick_batches"]


def _cases():
    cases = []
    for m in MODULES:
        mod = importlib.import_module(f"rillet.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, name, None)):
                    cases.append(pytest.param(mod, name, id=f"{m}.{name}"))
    return cases


CASES = _cases()
_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck_connection(folder)
    return _CONNECTIONS[folder]


def test_every_module_has_cases():
    assert len(CASES) >= 60


@pytest.mark.parametrize("mod,name", CASES)
def test_matches_sql_small(spark, sf_small, mod, name):
    problem = diff(getattr(mod, name)(spark, sf_small), _con(sf_small), getattr(mod, name.upper() + "_SQL"))
    assert problem is None, problem


@pytest.mark.parametrize("mod,name", CASES)
def test_matches_sql_odd(spark, odd_dir, mod, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("odd tables not present")
    problem = diff(getattr(mod, name)(spark, odd_dir), _con(odd_dir), getattr(mod, name.upper() + "_SQL"))
    assert problem is None, problem
