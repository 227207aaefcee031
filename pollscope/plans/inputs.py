"""Input tables for reports and analyses."""

import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pollscope.operators.quality import filter_complete_rows
from pollscope.plans.impressions import (
    build_impressions,
    build_showings,
    select_question_texts,
)
from pollscope.plans.promotions import build_promo_receipts
from pollscope.plans.question_metrics import build_total_metrics
from pollscope.plans.users import build_final_users, build_total_users
from pollscope.plans.vote_points import build_vote_points, with_point_stats
from pollscope.sources import Exports, Warehouse

log = logging.getLogger(__name__)


class Inputs(Exports):
    """Provides the source exports and the analysis tables derived from them.

    Tables already published in ``target`` are read from there, so reports do not recompute the same joins.
    Other tables are derived from the exports as part of the report's own query plan. Questions whose text is in
    ``placeholders`` are excluded from the impressions.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        target: str | None = None,
        placeholders: Sequence[str] = (),
    ):
        super().__init__(spark, source_dir)
        self._target = target
        self._placeholders = list(placeholders)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse for side outputs, located at the target or in a new directory if no target is set."""
        return Warehouse(self.spark, self._target)

    def _is_published(self, name: str) -> bool:
        label = self._target and self.warehouse.table(name).last_label()
        if label:
            log.info(
                "Reading %s as it was last published (%s), not from the exports",
                name,
                label,
            )
        return bool(label)

    def _without_placeholders(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(~col("question_text").isin(self._placeholders))
            if self._placeholders
            else df
        )

    def _published_or(
        self, name: str, build_fn: Callable[[Exports], DataFrame]
    ) -> DataFrame:
        return self.warehouse.read(name) if self._is_published(name) else build_fn(self)

    def total_users(self) -> DataFrame:
        """Return the strictly filtered user table with activity counters."""
        return self._published_or("total_users", build_total_users)

    def final_users(self) -> DataFrame:
        """Return the user table with activity counters that allows nulls in optional columns."""
        return self._published_or("final_users", build_final_users)

    def impressions(self) -> DataFrame:
        """Return one row per question shown."""
        return self._without_placeholders(
            self._published_or("question_impressions", build_impressions)
        )

    def showings(self) -> DataFrame:
        """Return impressions for reports that aggregate first and then join to ``shown_texts``."""
        return self._published_or("question_impressions", build_showings)

    def shown_texts(self) -> DataFrame:
        """Return the ID and text of each question eligible for impressions."""
        return self._without_placeholders(
            filter_complete_rows(select_question_texts(self["questions"]))
        )

    def promo_receipts(self) -> DataFrame:
        """Return the receipts that match a known promotion."""
        return self._published_or("promo_receipts", build_promo_receipts)

    def total_metrics(self) -> DataFrame:
        """Return all-time metrics per categorised question."""
        return self._published_or("question_metrics_total", build_total_metrics)

    def vote_points(self) -> DataFrame:
        """Return the full vote-point history with metrics for points spent and earned."""
        if self._is_published("vote_points_all"):
            return with_point_stats(self.warehouse.read("vote_points_all"))
        return build_vote_points(self)
