"""Plan shape of the jobs: the data work stays inside the JVM, and scans read only what they need."""

from __future__ import annotations

import inspect
import os

import pytest

from pipewright.jobs import  mining
from pipewright.sources.tables import read_table

# Physical operators that move rows through a Python worker.
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow", "FlatMapCoGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_basket_scan_pushes_null_filter(spark, sf001):
    plan = plan_of(mining.basket_feedback(read_table(spark, sf001, "baskets")))
    assert "PushedFilters: [IsNotNull(items)" in plan
    assert "closed_at" not in [line for line in plan.splitlines() if "FileScan" in line][0]
