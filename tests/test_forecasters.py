"""Test the forecasters on simulated series against dense linear algebra and simple recursive references."""

import json
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_allclose

from cartoncast.errors import EmptyResultError, SettingsError
from cartoncast.forecasters import arima, kalman, pooled, pretrained
from cartoncast.forecasters.baselines import NAIVE
from cartoncast.forecasters.pooled import POOLED
from cartoncast.forecasters.registry import (
    Forecaster,
    get_forecaster,
    register_forecaster,
)
from cartoncast.forecasters.training import (
    to_forecasts,
    training_histories,
    explode_horizon_steps,
)
from cartoncast.jobs.forecasts import run_models
from tests.dense_trend import dense_likelihood, dense_prediction
from tests.support import SETTINGS, make_df, collect_tuples, week

MODELS = [NAIVE, kalman.KALMAN, arima.ARIMA, POOLED, pretrained.PRETRAINED]
RNG = np.random.default_rng(7)
TRENDING_SERIES = {
    f"trend{n}": 80
    + (RNG.normal(0, n % 3, size) + RNG.normal(0, 0.1, size).cumsum()).cumsum()
    + RNG.normal(0, 2, size)
    for n, size in enumerate([8, 9, 15, 30, 45, 60, 60, 60, 70, 70])
}
EDGE_CASE_SERIES = {
    "constant": [7.1] * 20,
    "zero": [0] * 20,
    "line": np.arange(20) * 2.0 + 5,
    "falling": 40 - np.arange(20) * 2.0,
    "returns": [-3, -1] * 6,
    "intermittent": [0, 0, 0, 9] * 6,
    "one": [4],
    "three": [1, 5, 3],
    "seven": [3, 1, 4, 1, 5, 9, 2],
}


def make_weekly_df(spark, series):
    rows = [
        (sku, week(-lag), float(qty))
        for sku, values in series.items()
        for lag, qty in enumerate(values[::-1])
    ]
    weekly_df = make_df(
        spark, "sku string, week_start date, net_qty_unconstrained double", rows
    )
    return weekly_df.selectExpr("*", "true AS has_min_history", "true AS is_active")


def make_training_histories(spark, series):
    return training_histories(make_weekly_df(spark, series), [0])


def bands(forecasts_df) -> dict[str, np.ndarray]:
    """Return an array per SKU with rows (lower, value, upper) and one column per forecast week."""
    forecasts_pdf = forecasts_df.toPandas().sort_values("forecast_week_start")
    columns = ["lower_bound", "forecast_value", "upper_bound"]
    return {
        sku: group[columns].to_numpy().T for sku, group in forecasts_pdf.groupby("sku")
    }


@pytest.fixture(scope="module")
def forecasts(spark):
    histories_df = make_training_histories(
        spark, TRENDING_SERIES | EDGE_CASE_SERIES | {"twin": TRENDING_SERIES["trend5"]}
    )
    return {
        name: bands(get_forecaster(name)(histories_df, SETTINGS)) for name in MODELS
    }


@pytest.mark.parametrize("model", MODELS)
def test_every_model_returns_valid_ten_week_forecast(forecasts, model):
    short_history_skus = {
        kalman.KALMAN: {"one", "three", "seven"},
        arima.ARIMA: {"one"},
    }.get(model, set())
    assert (
        forecasts[model].keys()
        == {*TRENDING_SERIES, *EDGE_CASE_SERIES, "twin"} - short_history_skus
    )
    for lower, value, upper in forecasts[model].values():
        assert len(value) == 10 and np.isfinite([lower, value, upper]).all()
        assert (lower <= np.maximum(value, 0)).all() and (value <= upper).all()
    assert_allclose(forecasts[model]["constant"][1], 7.1)
    assert_allclose(forecasts[model]["zero"][1], 0)
    assert_allclose(forecasts[model]["twin"], forecasts[model]["trend5"])


def test_naive_interval_uses_last_four_weeks(forecasts):
    margin = 1.645 * np.std([1, 5, 9, 2], ddof=1)
    assert_allclose(forecasts[NAIVE]["seven"][:, 9], [0, 4.25, 4.25 + margin])
    assert_allclose(forecasts[NAIVE]["one"], 4)
    assert_allclose(forecasts[NAIVE]["returns"][1], -2)


def test_kalman_extrapolates_linear_trend_and_clips_at_zero(forecasts):
    assert_allclose(forecasts[kalman.KALMAN]["line"], [np.arange(20, 30) * 2.0 + 5] * 3)
    assert_allclose(forecasts[kalman.KALMAN]["falling"], 0, atol=1e-9)


def test_kalman_fit_matches_dense_maximum_likelihood(spark, forecasts):
    fits = {
        fit.sku: fit
        for fit in kalman.fit_trends(
            make_training_histories(spark, TRENDING_SERIES | EDGE_CASE_SERIES), SETTINGS
        ).collect()
    }
    assert {sku for sku, fit in fits.items() if fit.is_straight} == {
        "constant",
        "zero",
        "line",
        "falling",
    }
    assert (fits["line"].noise_variance, fits["line"].log_likelihood) == (0, None)
    grid = [
        point
        for point in product([0, 1, 2, 4, 8], [0, 0.3, 1, 3, 9], [0, 0.003, 0.03, 0.3])
        if any(point)
    ]
    for sku, values in TRENDING_SERIES.items():
        fit = fits[sku]
        variances = fit.noise_variance, fit.level_variance, fit.slope_variance
        assert fit.log_likelihood == pytest.approx(
            dense_likelihood(values, variances), abs=1e-6
        )
        assert (
            fit.log_likelihood
            > max(dense_likelihood(values, point) for point in grid) - 0.05
        )
        mean, variance = dense_prediction(values, variances, 10)
        expected = mean + np.outer([-1, 0, 1], SETTINGS.z_score * np.sqrt(variance))
        assert_allclose(
            forecasts[kalman.KALMAN][sku], np.maximum(expected, 0), atol=1e-6
        )


def test_kalman_states_have_no_lookahead(spark):
    variances = (1.0, 0.1, 0.001)
    states = kalman.estimate_trend_states(
        make_training_histories(spark, TRENDING_SERIES), SETTINGS, variances
    ).collect()
    assert len(states) == sum(len(values) - 1 for values in TRENDING_SERIES.values())
    for state in states:
        n_observed = (
            len(TRENDING_SERIES[state.sku]) - (week(0) - state.week_start).days // 7
        )
        (first_step, second_step), _ = dense_prediction(
            TRENDING_SERIES[state.sku][:n_observed], variances, 2
        )
        assert_allclose(
            state[2:],
            [2 * first_step - second_step, second_step - first_step, first_step],
            atol=1e-6,
        )


def test_arima_forecasts_match_stored_coefficients(spark, forecasts):
    for fit in arima.fit_arima(
        make_training_histories(spark, TRENDING_SERIES | EDGE_CASE_SERIES), SETTINGS
    ).collect():
        values = np.asarray((TRENDING_SERIES | EDGE_CASE_SERIES)[fit.sku], dtype=float)
        assert (
            fit.p + fit.q <= 3
            and fit.d <= 2
            and not any(fit.ar[fit.p :] + fit.ma[fit.q :])
        )

        def extrapolate_arma(observed, fit=fit):
            series, residuals = [0.0] * 3, [0.0] * 3
            for n in range(len(observed) + 10):
                predicted = np.dot(fit.ar, series[:-4:-1]) + np.dot(
                    fit.ma, residuals[:-4:-1]
                )
                series.append(observed[n] if n < len(observed) else predicted)
                residuals.append(series[-1] - predicted)
            return np.array(series[3:])

        mean = extrapolate_arma(np.diff(values, fit.d) - fit.mean)[-10:] + fit.mean
        impulse_responses = extrapolate_arma([1.0])[:10]
        for order in reversed(range(fit.d)):
            mean = np.diff(values, order)[-1] + mean.cumsum()
            impulse_responses = impulse_responses.cumsum()
        margin = SETTINGS.z_score * np.sqrt(
            fit.noise_variance * np.cumsum(impulse_responses**2)
        )
        assert_allclose(
            forecasts[arima.ARIMA][fit.sku],
            np.maximum(mean + np.outer([-1, 0, 1], margin), 0),
            atol=1e-6,
        )


def test_arima_recovers_simulated_processes(spark):
    innovations = np.random.default_rng(1).normal(size=(15, 400))
    processes = {
        "ar": [np.convolve(noise, 0.5 ** np.arange(50))[:400] for noise in innovations],
        "ima": [np.convolve(noise, [1, -0.5])[:400].cumsum() for noise in innovations],
        "twice": [noise.cumsum().cumsum() for noise in innovations],
    }
    series = {
        f"{kind} {n}": values
        for kind, samples in processes.items()
        for n, values in enumerate(samples)
    }
    fits_df = arima.fit_arima(
        make_training_histories(spark, series), SETTINGS
    ).selectExpr(
        "split(sku, ' ')[0] AS kind",
        "d",
        "ar[0] + ma[0] AS first_response",
        "noise_variance",
    )
    assert_allclose(
        fits_df.toPandas().groupby("kind").median(),
        [[0, 0.5, 1], [1, -0.5, 1], [2, 0, 1]],
        atol=0.08,
    )


@pytest.mark.parametrize("noise", [0, 0.5, 2])
def test_arima_drift_extrapolates_noisy_linear_trends(spark, noise):
    linear_series = np.arange(1, 53) + np.random.default_rng(2).normal(
        0, noise, (200, 52)
    )
    histories_df = make_training_histories(
        spark, {str(n): values for n, values in enumerate(linear_series)}
    )
    report_pdf = arima.describe_models(
        arima.fit_arima(histories_df, SETTINGS)
    ).toPandas()
    assert (
        report_pdf.week_10_value.mean() == pytest.approx(62, rel=0.03)
        and report_pdf.has_drift.mean() > 0.8
    )


def test_arima_rarely_selects_drift_for_random_walks(spark):
    random_walks = 500 + np.random.default_rng(4).normal(size=(100, 70)).cumsum(axis=1)
    histories_df = make_training_histories(
        spark, {str(n): values for n, values in enumerate(random_walks)}
    )
    assert (
        arima.describe_models(arima.fit_arima(histories_df, SETTINGS))
        .where("has_drift")
        .count()
        < 35
    )


def test_pooled_interval_blends_normal_and_empirical_quantiles(spark):
    # Constant series have zero forecast error. Of 45 weeks, 32 are targets in the last age band, minus the holdout.
    histories_df = training_histories(
        make_weekly_df(spark, {"A": [5] * 45}), [0, 1, 2, 3, 4, 32]
    )
    model_df = pooled.fit_pooled(histories_df, SETTINGS).where(
        "age_band = 2 AND step = 1"
    )
    upper_quantiles = [
        upper
        for _, upper in collect_tuples(model_df, "holdout_weeks", "error_quantiles[1]")
    ]
    assert_allclose(
        upper_quantiles,
        [
            SETTINGS.z_score * 30 / (30 + n_errors)
            for n_errors in (32, 31, 30, 29, 28, 0)
        ],
    )


def test_pooled_interval_reflects_large_errors(spark):
    histories_df = make_training_histories(
        spark, {str(n): [0, 1000] for n in range(270)}
    )
    (fit,) = (
        pooled.fit_pooled(histories_df, SETTINGS)
        .where("age_band = 0 AND step = 1")
        .collect()
    )
    assert fit.error_quantiles[1] == pytest.approx(900, rel=0.02)


def test_sweep_builds_same_number_of_pooled_examples_as_shortest_holdout(
    spark, monkeypatch
):
    example_counts = []
    original_solve = pooled._solve_regressions

    def solve_spy(examples_df, *args):
        example_counts.append(examples_df.count())
        return original_solve(examples_df, *args)

    monkeypatch.setattr(pooled, "_solve_regressions", solve_spy)
    for holdouts in ([2], range(2, 10)):
        pooled.fit_pooled(
            training_histories(make_weekly_df(spark, TRENDING_SERIES), holdouts),
            SETTINGS,
        )
    assert example_counts[0] == example_counts[1] > 0


def test_pretrained_model_rejects_unsupported_horizon(spark):
    histories_df = make_training_histories(spark, {"A": [1, 9]})
    assert (
        pretrained.pretrained_forecast(
            histories_df, replace(SETTINGS, horizon_weeks=13)
        ).count()
        == 13
    )
    with pytest.raises(SettingsError, match="horizon of 14"):
        pretrained.pretrained_forecast(
            histories_df, replace(SETTINGS, horizon_weeks=14)
        )


def test_backdated_run_is_rejected_before_any_write(spark, warehouse, tmp_path):
    with pytest.raises(SettingsError, match="may not train"):
        run_models(
            make_weekly_df(spark, TRENDING_SERIES),
            warehouse,
            replace(SETTINGS, run_date=week(-1)),
        )
    assert not list(tmp_path.iterdir())


def test_pooled_model_applies_learned_launch_pattern_to_new_sku(spark):
    launches = {f"old{n}": [100 + n] + [10] * 20 for n in range(60)}
    histories_df = make_training_histories(spark, launches | {"young": [130, 10]})
    assert (
        bands(get_forecaster(POOLED)(histories_df, SETTINGS))["young"][1] < 35
    ).all()


@pytest.mark.parametrize("model", [kalman.KALMAN, arima.ARIMA, POOLED])
def test_no_leakage_from_other_holdouts_or_held_out_weeks(spark, forecasts, model):
    series = TRENDING_SERIES | EDGE_CASE_SERIES | {"twin": TRENDING_SERIES["trend5"]}
    weekly_df = make_weekly_df(
        spark, {sku: [*values, 900, 0, 900] for sku, values in series.items()}
    )
    holdout_df = get_forecaster(model)(
        training_histories(weekly_df, [1, 3, 5]), SETTINGS
    ).where("holdout_weeks = 3")
    for sku, band in bands(holdout_df).items():
        assert_allclose(band, forecasts[model][sku], atol=1e-6)


def test_failed_fit_is_reported_and_skipped(spark, warehouse, caplog):
    weekly_df = make_weekly_df(
        spark, {"overflowing": [1e200, 0] * 6, "fine": TRENDING_SERIES["trend3"]}
    )
    stored_df = run_models(
        weekly_df,
        warehouse,
        replace(SETTINGS, models=(kalman.KALMAN, arima.ARIMA), horizon_weeks=3),
    )
    assert collect_tuples(stored_df, "sku") == [("fine",)] * 6
    assert caplog.text.count("skips 1 SKUs") == 2
    assert collect_tuples(warehouse.models(arima.ARIMA).read(), "sku", "is_fitted") == [
        ("fine", True),
        ("overflowing", False),
    ]


def test_nothing_is_written_when_no_trend_can_be_fitted(spark, warehouse, tmp_path):
    with pytest.raises(EmptyResultError):
        run_models(
            make_weekly_df(spark, {"seven": EDGE_CASE_SERIES["seven"]}),
            warehouse,
            replace(SETTINGS, models=(kalman.KALMAN,)),
        )
    assert not list(tmp_path.iterdir())


def test_custom_forecaster_can_be_registered(spark, warehouse):
    def forecast_peak(histories, settings):
        steps_df = explode_horizon_steps(histories, settings)
        peak_expr = "array_max(history)"
        return to_forecasts(
            steps_df,
            settings,
            model="'peak'",
            value=peak_expr,
            lower=peak_expr,
            upper=peak_expr,
        )

    register_forecaster("peak", Forecaster(forecast_peak))
    stored_df = run_models(
        make_weekly_df(spark, {"A": [1, 9, 2]}),
        warehouse,
        replace(SETTINGS, models=("peak",)),
    )
    assert set(collect_tuples(stored_df, "model_name", "forecast_value")) == {
        ("peak", 9.0)
    }


def test_packaged_model_matches_pretraining_output(spark, tmp_path):
    model_json = pretrained.pretrain(
        pretrained.generate_synthetic_histories(spark),
        replace(SETTINGS, horizon_weeks=13),
    )
    for trained, packaged in zip(
        json.loads(model_json),
        json.loads(pretrained.PACKAGED_MODEL.read_text()),
        strict=True,
    ):
        assert_allclose(
            trained["weights"] + trained["band"],
            packaged["weights"] + packaged["band"],
            atol=0.01,
        )


def test_pretrained_model_path_is_configurable(spark, tmp_path):
    path = tmp_path / "last_value.json"
    path.write_text(
        json.dumps(
            [{"age_band": 0, "step": 1, "weights": [1, 0, 0, 0], "band": [0, 0]}]
        )
    )
    settings = replace(SETTINGS, pretrained_model_path=str(path), horizon_weeks=1)
    assert_allclose(
        bands(
            pretrained.pretrained_forecast(
                make_training_histories(spark, {"A": [1, 9]}), settings
            )
        )["A"],
        9,
    )


@pytest.mark.parametrize("model", [kalman.KALMAN, arima.ARIMA])
def test_edge_case_fits_are_independent_of_other_series_in_batch(spark, model):
    rng = np.random.default_rng(3)
    generators = [
        lambda n: rng.poisson(0.1, n),
        lambda n: np.eye(n)[rng.integers(n)],
        lambda n: np.arange(n) >= rng.integers(n),
        lambda n: np.arange(n) % 2,
        lambda n: np.arange(n) ** 2,
        lambda n: rng.standard_cauchy(n),
    ]
    series = {
        str(k): generators[k % 6](rng.integers(8, 80)) * 10.0 ** rng.integers(-3, 10)
        for k in range(1200)
    }
    subset = {sku: series[sku] for sku in list(series)[::7]}
    all_bands, subset_bands = (
        bands(get_forecaster(model)(make_training_histories(spark, s), SETTINGS))
        for s in (series, subset)
    )
    assert (
        all_bands.keys() == series.keys()
        and np.isfinite(list(all_bands.values())).all()
    )
    for sku, band in subset_bands.items():
        assert_allclose(
            band, all_bands[sku], rtol=1e-6, atol=1e-6 * np.abs(series[sku]).max()
        )


def test_sku_holdouts_share_grid_search_and_match_individual_fits(monkeypatch):
    def fit_batch(histories):
        observed_mask = np.arange(70, 0, -1)[:, None] <= np.array(
            list(map(len, histories))
        )
        demand = np.zeros(observed_mask.shape)
        demand.T[observed_mask.T] = np.concatenate(histories)
        return kalman._fit(demand, observed_mask)

    train_series = [
        TRENDING_SERIES[sku][:-holdout_weeks]
        for sku in ("trend9", "trend4", "trend5")
        for holdout_weeks in range(8, 16)
    ]
    individual_fits = [fit_batch([history]) for history in train_series]
    original_likelihood = kalman._profile_likelihood
    batch_sizes = []

    def likelihood_spy(demand, *args):
        batch_sizes.append(demand.shape[1])
        return original_likelihood(demand, *args)

    monkeypatch.setattr(kalman, "_profile_likelihood", likelihood_spy)
    for name, values in fit_batch(train_series).items():
        assert list(values) == [model[name][0] for model in individual_fits]
    assert batch_sizes[0] == 3
