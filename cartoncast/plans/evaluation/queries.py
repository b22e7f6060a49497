"""Queries on model accuracy, model selection and selection stability."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cartoncast.forecasters.baselines import BASELINES, trailing_mean_forecasts
from cartoncast.forecasters.training import training_histories
from cartoncast.jobs import weekly as weekly_job
from cartoncast.jobs.sweep import BY_HOLDOUT, HOLDOUTS, SWEEP_MODELS, run_sweep
from cartoncast.jobs.validation import publish_checked
from cartoncast.operators import evaluation, winners
from cartoncast.operators.checks import WINNER_CHECKS
from cartoncast.plans.flow import EVALUATION, EvaluationPipeline
from cartoncast.session import run_concurrently, estimate_partition_count
from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.warehouse import Warehouse

SWEEP = replace(EVALUATION, models=SWEEP_MODELS)
# Target bytes of stored weekly demand per baseline sweep task. Each SKU fans out to every holdout and model.
WEEKLY_BYTES_PER_TASK = 1 << 20


def weekly_evaluation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EVALUATION,
) -> DataFrame:
    """Run the full evaluation, including fitted models, and return each SKU's new winner."""
    return weekly_job.run(
        weekly_job.RunMode.EVALUATION,
        Inputs(spark, data_dir),
        Warehouse(spark, output_dir),
        settings,
    )


def scored_weeks(
    spark: SparkSession, data_dir: str, settings: Settings = EVALUATION
) -> DataFrame:
    """Score each model's latest forecasts against the holdout weeks and flag extreme errors."""
    return EvaluationPipeline(spark, data_dir, settings).scored(settings)


def model_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = EVALUATION
) -> DataFrame:
    """Compute accuracy and prediction interval metrics per model and SKU."""
    return EvaluationPipeline(spark, data_dir, settings).metrics(settings)


def model_winners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EVALUATION,
) -> DataFrame:
    """Select winners from the delivered models and the naive baseline, and overwrite the winner table."""
    pipeline = EvaluationPipeline(spark, data_dir, settings)
    metrics, labels = run_concurrently(
        spark, lambda: pipeline.metrics(settings), lambda: pipeline.labels
    )
    selected_models = winners.with_sku_description(
        winners.select_winners(metrics, settings), labels
    )
    return publish_checked(Warehouse(spark, output_dir), WINNER_CHECKS, selected_models)


def winner_history_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EVALUATION,
) -> DataFrame:
    """Snapshot an evaluation's winners twice and return the history. Same-day snapshots are idempotent."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    selected_models = model_winners(spark, data_dir, warehouse.root, settings)
    for _ in range(2):
        weekly_job.snapshot_winners(selected_models, inputs, warehouse, settings)
    return (
        warehouse["winner_history"]
        .read()
        .select("sku", "evaluation_run_date", "holdout_weeks", "selected_model")
    )


def winner_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each SKU's winner across evaluation cycles."""
    return winners.compute_winner_consistency(Inputs(spark, data_dir)["winner_history"])


def interval_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = EVALUATION
) -> DataFrame:
    """Measure the calibration and width of each model's prediction intervals."""
    pipeline = EvaluationPipeline(spark, data_dir, settings)
    return evaluation.compute_interval_calibration(
        pipeline.latest(settings), pipeline.weekly, settings
    )


def accuracy_by_lead(
    spark: SparkSession, data_dir: str, settings: Settings = EVALUATION
) -> DataFrame:
    """Score all stored vintages against actuals, by model and lead time in weeks."""
    pipeline = EvaluationPipeline(spark, data_dir, settings)
    return evaluation.compute_accuracy_by_lead(
        pipeline.vintages(settings), pipeline.weekly, settings
    )


def holdout_sweep_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SWEEP,
    holdouts: Sequence[int] = HOLDOUTS,
) -> DataFrame:
    """Run model selection over the fitted models for each holdout and return the winners."""
    return run_sweep(
        Inputs(spark, data_dir), Warehouse(spark, output_dir), settings, holdouts
    )


def baseline_sweep_winners(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EVALUATION,
    holdouts: Sequence[int] = HOLDOUTS,
) -> DataFrame:
    """Select winners among three trailing-mean baselines for each holdout, as a benchmark for the fitted models.

    Weekly demand is repartitioned by SKU before the fan-out by holdout, model and step, to avoid shuffling forecasts.
    """
    weekly = EvaluationPipeline(spark, data_dir, settings).weekly
    n_partitions = estimate_partition_count(weekly, WEEKLY_BYTES_PER_TASK)
    histories = training_histories(weekly.repartition(n_partitions, "sku"), holdouts)
    actuals = evaluation.filter_holdout_weeks(weekly, max(holdouts)).repartition(
        n_partitions, "sku"
    )
    forecasts = trailing_mean_forecasts(histories, settings, BASELINES)
    scored = evaluation.score_weeks(
        forecasts, actuals, settings, BY_HOLDOUT, partitioned=True
    )
    return winners.select_winners(
        evaluation.model_metrics(scored, BY_HOLDOUT, partitioned=True),
        settings,
        BY_HOLDOUT,
    )


def sweep_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EVALUATION,
    holdouts: Sequence[int] = HOLDOUTS,
) -> DataFrame:
    """Compute the SKU count and volume share for each holdout and selected baseline model."""
    return winners.summarize_sweep(
        baseline_sweep_winners(spark, data_dir, settings, holdouts)
    )


def sweep_forecastability(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EVALUATION,
    holdouts: Sequence[int] = HOLDOUTS,
) -> DataFrame:
    """Aggregate the best baseline models' extreme error rates by holdout and sales quartile."""
    return winners.compute_sweep_forecastability(
        baseline_sweep_winners(spark, data_dir, settings, holdouts), settings
    )


def sku_forecastability(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EVALUATION,
    holdouts: Sequence[int] = HOLDOUTS,
) -> DataFrame:
    """Summarize forecastability per SKU and flag SKUs that are hard to forecast at every holdout."""
    sweep_winners = baseline_sweep_winners(spark, data_dir, settings, holdouts)
    return winners.classify_sku_forecastability(
        sweep_winners, len(set(holdouts)), settings
    )
