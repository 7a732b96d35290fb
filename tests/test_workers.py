"""The fit runs where the package is importable on the submitting machine alone."""

from __future__ import annotations

import os
import subprocess
import sys

from launchlift.session import PACKAGE

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from launchlift.session import ship_package
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
ship_package(spark)
def find(batches):
    import launchlift.operators.bayes_fit
    yield from batches
assert spark.range(3).mapInArrow(find, "id long").count() == 3
"""


def test_workers_import_the_shipped_package(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run(
        [sys.executable, "-c", SCRIPT, os.path.dirname(PACKAGE)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=120
    )
    assert run.returncode == 0, run.stderr[-2000:]
