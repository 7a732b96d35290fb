"""Shared intermediate results of a study run.

A :class:`StudyContext` builds each intermediate DataFrame once, lazily, from the
delivered panel and the studies table, so every plan that needs the valid panel,
the windows or their statistics reuses the same logical plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.operators import panel as P
from launchlift.operators import scaling as SC
from launchlift.operators import windows as W
from launchlift.session import materialize


class StudyContext:
    """Valid panel, windows, window rows and window facts of a set of studies.

    ``panel`` is a delivered panel (text or date ``date`` column); ``studies`` has the
    study settings. ``valid`` may be given directly when the panel was already
    validated elsewhere. Only windows of ``phases`` are built.
    """

    def __init__(
        self,
        panel: DataFrame | None,
        studies: DataFrame,
        valid: DataFrame | None = None,
        phases: tuple[str, ...] = ("backtest", "impact"),
    ):
        self.panel = panel
        self.studies = studies
        self.phases = phases
        self._valid = valid

    @cached_property
    def parsed(self) -> DataFrame:
        return P.parse_panel(self.panel)

    @cached_property
    def issues(self) -> DataFrame:
        return P.panel_issues(self.parsed)

    @cached_property
    def valid(self) -> DataFrame:
        if self._valid is not None:
            return self._valid
        return materialize(P.prepare_panel(self.parsed, self.issues))

    @cached_property
    def windows(self) -> DataFrame:
        return materialize(W.study_windows(self.studies, self.valid).where(F.col("phase").isin(*self.phases)))

    @cached_property
    def rows(self) -> DataFrame:
        return W.window_rows(self.windows, self.valid)

    @cached_property
    def facts(self) -> DataFrame:
        return materialize(SC.window_facts(self.windows, self.valid))

    @cached_property
    def stats(self) -> DataFrame:
        return SC.training_stats(self.facts)

    @cached_property
    def scaled(self) -> DataFrame:
        return SC.scaled_rows(self.facts, self.rows)

    def ok_windows(self, phase: str | None = None) -> DataFrame:
        f = self.facts.where(F.col("status") == "ok")
        if phase:
            f = f.where(F.col("phase") == phase)
        return f.select(*W.WINDOW_KEY)
