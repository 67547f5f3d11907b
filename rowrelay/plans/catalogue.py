"""Look up built-in plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowrelay.plans import (
    databases,
    history,
    loading,
    messages,
    monitoring,
    reconciliation,
    replication,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (
            replication,
            loading,
            databases,
            messages,
            history,
            reconciliation,
            monitoring,
            streams,
        )
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def get_plan(name: str) -> Plan:
    plans = get_all_plans()
    if name not in plans:
        raise ValueError(f"unknown plan {name!r}; choose from {', '.join(plans)}")
    return plans[name]
