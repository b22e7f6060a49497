"""Pipelines that chain operators over the raw tables, for queries that need no warehouse."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartoncast.forecasters.baselines import NAIVE, naive_forecast
from cartoncast.forecasters.training import training_histories
from cartoncast.functions.literals import literal, literal_list
from cartoncast.jobs.demand import get_scoped_days
from cartoncast.operators import (
    daily,
    evaluation,
    labels,
    scope,
    totals,
    vintages,
    weekly,
    winners,
)
from cartoncast.session import run_concurrently
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.scratch import materialize

# Default run settings for the built-in queries.
PRODUCTION = Settings(run_date=date(2026, 3, 4))
EVALUATION = Settings(run_date=date(2026, 3, 3), holdout_weeks=10)
# Payload fetch timestamp: the evening of the production run date in the shop's time zone.
FETCHED_AT = datetime(2026, 3, 5, 2, 30, tzinfo=UTC)

_IS_NAIVE = f"model_name = {literal(NAIVE)}"


class DemandPipeline:
    """Builds demand tables as lazy DataFrames, for queries that read them only once."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self.inputs = Inputs(spark, data_dir)
        self.settings = settings

    @cached_property
    def labels(self) -> DataFrame:
        categories = scope.stage_product_categories(self.inputs["product_categories"])
        return labels.sku_labels(self.inputs["order_lines"], categories)

    @cached_property
    def daily(self) -> DataFrame:
        return daily.daily_demand(
            get_scoped_days(self.inputs, self.settings), self.settings
        )

    @cached_property
    def calendar_weeks(self) -> DataFrame:
        return weekly.calendar_weeks(self.daily)

    @cached_property
    def complete_weeks(self) -> DataFrame:
        return weekly.complete_weeks(self.calendar_weeks)

    @cached_property
    def weekly(self) -> DataFrame:
        return weekly.weekly_demand(self.complete_weeks, self.settings)

    @cached_property
    def sku_histories(self) -> DataFrame:
        return weekly.sku_histories(self.calendar_weeks, self.settings)


class EvaluationPipeline(DemandPipeline):
    """Evaluates the delivered models against the naive baseline, materializing DataFrames that are reused."""

    @cached_property
    def labels(self) -> DataFrame:
        return materialize(super().labels, "labels")

    @cached_property
    def weekly(self) -> DataFrame:
        return materialize(super().weekly, "weekly")

    def naive(self, settings: Settings) -> DataFrame:
        """Build the naive baseline vintage for a run."""
        return naive_forecast(
            training_histories(self.weekly, [settings.holdout_weeks]), settings
        ).drop("holdout_weeks")

    def vintages(self, settings: Settings) -> DataFrame:
        """Return all uncapped vintages as of the run date."""
        return vintages.get_accepted_forecasts(self._deliveries(settings)).unionByName(
            self.naive(settings)
        )

    def latest(self, settings: Settings) -> DataFrame:
        """Return each model's latest uncapped vintage."""
        delivered, naive = run_concurrently(
            self.inputs.spark,
            lambda: vintages.get_latest_accepted_vintages(self._deliveries(settings)),
            lambda: self.naive(settings),
        )
        forecasts = delivered.unionByName(naive)
        return (
            forecasts
            if delivered.filter(_IS_NAIVE).isEmpty()
            else vintages.get_latest_vintages(forecasts)
        )

    def scored(self, settings: Settings) -> DataFrame:
        """Score the latest vintages against weekly actuals."""
        return self.score(self.latest(settings), settings)

    def score(self, forecasts: DataFrame, settings: Settings) -> DataFrame:
        """Score the given forecasts against weekly actuals."""
        actuals = evaluation.filter_weeks_from(
            self.weekly, evaluation.get_first_forecast_week(forecasts)
        )
        return evaluation.score_weeks(forecasts, actuals, settings)

    def metrics(self, settings: Settings) -> DataFrame:
        """Compute accuracy metrics per model and SKU over the scored weeks."""
        return evaluation.model_metrics(self.scored(settings))

    @cached_property
    def current(self) -> DataFrame:
        """Each model's latest vintage, capped."""
        return vintages.cap_forecasts(
            self.latest(self.settings), self.weekly, self.settings
        )

    @cached_property
    def choices(self) -> DataFrame:
        """The chosen model and its forecast total for each SKU in the current forecasts."""
        current_winners = winners.get_current_winners(self.inputs["winner_history"])
        return totals.choose_models(
            totals.compute_model_totals(self.current, self.settings),
            current_winners,
            self.settings,
        )

    def _deliveries(self, settings: Settings) -> DataFrame:
        """Return forecasts delivered by the run date, excluding retired models and this run's own naive vintage."""
        run_date = literal(settings.run_date)
        is_excluded = f"forecast_run_date > {run_date} OR {_IS_NAIVE} AND forecast_run_date = {run_date}"
        if settings.retired_models:
            is_excluded += (
                f" OR model_name IN ({literal_list(settings.retired_models)})"
            )
        return self.inputs["forecast_vintages"].filter(f"NOT ({is_excluded})")


class PublishingPipeline(EvaluationPipeline):
    """Builds SKU demand totals. Forecasts and SKU histories share a single scan of the order lines."""

    @cached_property
    def calendar_weeks(self) -> DataFrame:
        return materialize(super().calendar_weeks, "weeks")

    @cached_property
    def sku_totals(self) -> DataFrame:
        """Each listed SKU's total demand over the forecast horizon."""
        choices, sku_labels = run_concurrently(
            self.inputs.spark, lambda: self.choices, lambda: self.labels
        )
        return totals.build_sku_demand_totals(
            choices, self.sku_histories, sku_labels, self.settings
        )
