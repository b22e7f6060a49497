"""Immutable configuration holding all tunable parameters of a run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

from cartoncast.errors import SettingsError


@dataclass(frozen=True)
class Settings:
    """Run parameters. Operators never read the system clock; to reproduce a past run, use the inputs as of that run."""

    run_date: date

    # Brand and category keys to forecast in addition to those in the scope table.
    extra_scope: tuple[str, ...] = ()
    # Stock-outs within this many weeks of a SKU's first sale are not imputed: launch demand is too noisy.
    launch_weeks: int = 12
    # Weeks with more stock-out days than this are excluded from scoring and from the winsorization ceiling.
    max_low_stock_days: int = 3
    # A SKU's first weeks reflect channel fill and are excluded from its ceiling calculation.
    channel_fill_weeks: int = 2
    # Trailing weeks excluded from the ceiling calculation. Set to holdout_weeks to prevent leakage in evaluation.
    ceiling_blind_weeks: int = 0
    # The quantile of weekly demand used as the reference level for the caps.
    ceiling_quantile: float = 0.75
    exact_ceilings: bool = True
    # Training input and forecasts are capped at these multiples of the reference level.
    input_cap_multiple: float = 3.0
    output_cap_multiple: float = 3.0
    # A SKU is forecast when it has at least this much history and a sale within the activity window.
    min_history_weeks: int = 4
    activity_window_weeks: int = 9

    # Complete weeks held out from training: 0 in production, more for an evaluation.
    holdout_weeks: int = 0
    # Forecast horizon, which is also the buyers' order window.
    horizon_weeks: int = 10
    confidence_level: float = 0.9
    # Models trained by the weekly run; delivered vintages are also candidates for model selection.
    models: tuple[str, ...] = ("naive_4wk_avg", "kalman_llt", "arima_plus")
    # Models excluded from selection; any other model's latest stored vintage stays eligible regardless of age.
    retired_models: tuple[str, ...] = ()
    kalman_min_train_weeks: int = 8
    # The pooled regression clips weekly deviations at this multiple of volatility to limit the influence of spikes.
    pooled_outcome_limit: float = 5.0
    # An ONNX file, or the output of ``pretrain``, to use in place of the packaged pretrained model.
    pretrained_model_path: str = ""

    # An error is extreme above this APE or, in a zero-demand week, at or above this quantity.
    extreme_ape: float = 0.5
    extreme_zero_week_qty: float = 5.0
    min_scored_weeks: int = 6
    # A SKU is hard to forecast when even its best model has extreme errors in this share of weeks.
    hard_extreme_rate: float = 0.5
    # Prediction intervals with coverage below this rate are overconfident.
    min_coverage_rate: float = 0.85

    # The model used for SKUs that have no winner yet.
    fallback_model: str = "ext_foundation"
    # Thresholds on the spread of model totals: models agree up to the low one and disagree above the high one.
    divergence_low: float = 0.25
    divergence_high: float = 0.75
    # Also materialize the dashboard view as a table for non-Spark consumers. It repeats all weeks per model.
    store_display: bool = False

    # The sales lookback window for days of cover, and the time zone for stock snapshot dates.
    sales_window_days: int = 14
    shop_time_zone: str = "America/Toronto"
    # The hour at which the weekly run starts, in the shop's time zone.
    weekly_run_hour: int = 8

    def __post_init__(self) -> None:
        minimums = {
            "launch_weeks": 0,
            "channel_fill_weeks": 0,
            "ceiling_blind_weeks": 0,
            "holdout_weeks": 0,
            "horizon_weeks": 1,
            "kalman_min_train_weeks": 3,
            "sales_window_days": 1,
        }
        for name, minimum in minimums.items():
            if getattr(self, name) < minimum:
                raise SettingsError(f"{name} must be at least {minimum}")
        if not self.models or len(set(self.models)) < len(self.models):
            raise SettingsError("models must name at least one model, and none twice")
        if not 0 < self.confidence_level < 1:
            raise SettingsError("confidence_level must lie between 0 and 1")
        if not 0 <= self.weekly_run_hour < 24 or self.pooled_outcome_limit <= 0:
            raise SettingsError(
                "weekly_run_hour must be 0 to 23, and pooled_outcome_limit positive"
            )
        if not 0 < self.ceiling_quantile <= 1:
            raise SettingsError("ceiling_quantile must be above 0 and at most 1")

    @property
    def z_score(self) -> float:
        """The two-sided standard normal critical value for the confidence level."""
        return NormalDist().inv_cdf((1 + self.confidence_level) / 2)
