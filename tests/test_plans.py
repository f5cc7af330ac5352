"""Physical plans of every job stay on Spark's scalable paths.

No Python UDF of any kind (everything runs as JVM expressions), no
Cartesian product or nested-loop join (every join has equi-join keys), and
no window without a partition key (which would put a whole table in one
task).
"""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from pharmgraph.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and not name.startswith("_")
    and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
)


def _formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes without a partition key.

    A Window node's arguments are its window expressions, its partition
    keys and its order keys; the partition list is left out when empty.
    """
    found = []
    for block in plan.split("\n\n"):
        if re.match(r"\(\d+\) Window\b", block.strip()):
            args = next(line for line in block.splitlines() if line.startswith("Arguments:"))
            if args.count("], [") < 2:
                found.append(args)
    return found


def test_every_job_is_checked():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_pairs_or_global_windows(spark, sf0001, name):
    plan = _formatted_plan(getattr(jobs, name)(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PAIR_NODES if n in plan]
    assert not _unpartitioned_windows(plan)
    assert plan.count("molfile:string") <= 1  # molfiles are read and parsed once at most
