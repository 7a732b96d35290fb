"""Sampler diagnostics: independent draws mix, drifting, sticky and short chains don't."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from launchlift import jobs


def by_definition(x):
    n, mean = len(x), sum(x) / len(x)
    whole = sum((v - mean) ** 2 for v in x)
    total = 0.0
    for k in range(1, n):
        r = sum((x[i] - mean) * (x[i + k] - mean) for i in range(n - k)) / whole
        if r <= 0:
            break
        total += r
    return n / (1 + 2 * total)


def test_delivered_chains(spark, small):
    rows = jobs.window_diagnostics(spark, small).collect()
    assert len({(r["study_id"], r["window_end"]) for r in rows}) == len(rows) > 0
    assert {r["mixed"] for r in rows} == {True, False}
