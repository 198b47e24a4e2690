"""Names of the ready-made jobs, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import feeds, keyed, landing, marks, messages, payroll, relay, salary, sites, tick_batches, ticks

_MODULES = (salary, keyed, ticks, marks, sites, messages, landing, payroll, feeds, relay, tick_batches)
_HELPERS = {"salary_arrivals", "banded_salaries", "seq_layout", "readings", "reading_layout", "tick_arrivals",
            "tick_layout", "mark_entries", "message_lines", "landed_lines", "parse_kind", "quarantine",
            "relay_upper", "file_starts", "write_recorded_windows"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of ``rillet.plans`` that takes ``(spark, base_dir)``, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and name not in _HELPERS
                    and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "base_dir")):
                found[name] = fn
    return found
