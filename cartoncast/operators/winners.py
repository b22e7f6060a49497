"""Per-SKU model selection, with selection stability and forecastability metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cartoncast.forecasters.baselines import NAIVE
from cartoncast.functions.literals import literal, literal_list
from cartoncast.functions.numbers import round_to_nine_decimals, round_half_away
from cartoncast.operators.ranking import with_quartile
from cartoncast.settings import Settings

# Names of the volume quartiles, largest first.
SALES_CATEGORIES = (
    "1 - first_quarter_selling_sku",
    "2 - second_quarter_selling_sku",
    "3 - third_quarter_selling_sku",
    "4 - fourth_quarter_selling_sku",
)
WINNER_EXTREME_RATE = "winner_extreme_weeks / n_weeks_scored"


def select_winners(
    metrics: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``best_models`` with each SKU's demand quartile added as ``sales_category``."""
    volume_order = [expr(round_to_nine_decimals("total_actual")).desc(), "sku"]
    leading_columns = [*by, "sku", "selected_model", "total_actual"]
    return with_quartile(
        best_models(metrics, settings, by), volume_order, by
    ).selectExpr(
        *leading_columns,
        f"elt(int(quartile), {literal_list(SALES_CATEGORIES)}) AS sales_category",
        f"* EXCEPT (quartile, {', '.join(leading_columns)})",
    )


def best_models(
    metrics: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Select the model with the fewest extreme errors per SKU, provided that it beats the naive baseline.

    Ties are broken by the error of the total, then by WAPE; a lower WAPE alone does not beat the
    baseline. The ``winner_`` columns describe the top-ranked model even when the baseline is selected.
    """
    ranking_struct = f"""named_struct(
        'extreme_weeks', n_extreme_weeks,
        'ranked_total_err', {round_to_nine_decimals("total_abs_pct_err")},
        'ranked_wape', {round_to_nine_decimals("wape")},
        'model', model_name,
        'total_err', total_abs_pct_err,
        'total_actual', total_actual,
        'n_weeks_scored', n_weeks_scored
    )"""
    is_candidate = f"n_weeks_scored >= {settings.min_scored_weeks} AND {round_to_nine_decimals('total_actual')} > 0"
    best_and_naive = (
        metrics.groupBy(*by, "sku")
        .agg(
            expr(f"min({ranking_struct}) FILTER (WHERE {is_candidate}) AS leader"),
            expr(
                f"min({ranking_struct}) FILTER (WHERE model_name = {literal(NAIVE)}) AS naive"
            ),
        )
        .filter("leader IS NOT NULL")
    )
    beats_naive = """leader.extreme_weeks < naive.extreme_weeks
        OR leader.extreme_weeks = naive.extreme_weeks AND leader.ranked_total_err < naive.ranked_total_err"""
    return best_and_naive.selectExpr(
        *by,
        "sku",
        f"if({beats_naive}, leader.model, {literal(NAIVE)}) AS selected_model",
        "leader.total_actual",
        "leader.extreme_weeks AS winner_extreme_weeks",
        "naive.extreme_weeks AS naive_extreme_weeks",
        "leader.n_weeks_scored",
        "leader.total_err AS winner_total_err",
        "naive.total_err AS naive_total_err",
    )


def with_sku_description(winners: DataFrame, labels: DataFrame) -> DataFrame:
    """Join SKU descriptions to the winners, keeping winners that have no label."""
    return labels.select("sku", "sku_description").join(winners, "sku", "right")


def get_current_winners(history: DataFrame) -> DataFrame:
    """Return the winners of the latest evaluation. SKUs missing from it do not fall back to earlier winners."""
    latest_run_date = history.selectExpr("max(evaluation_run_date)").scalar()
    return history.filter(col("evaluation_run_date") == latest_run_date).select(
        "sku", "selected_model"
    )


def compute_winner_consistency(history: DataFrame) -> DataFrame:
    """Compute each SKU's number of winner changes across cycles, current streak and most frequent winner."""
    recency_window = "OVER (PARTITION BY sku ORDER BY evaluation_run_date DESC)"
    return (
        history.selectExpr(
            "sku",
            "selected_model",
            f"bigint(row_number() {recency_window}) AS age",
            f"selected_model != lead(selected_model) {recency_window} AS is_switch",
        )
        .groupBy("sku", "selected_model")
        .agg(
            expr("count(*) AS n_wins"),
            expr("count_if(is_switch) AS n_takeovers"),
            expr("min(age) AS last_win_age"),
            expr("min(age) FILTER (WHERE is_switch) AS last_takeover_age"),
        )
        .groupBy("sku")
        .agg(
            expr("sum(n_wins) AS n_cycles"),
            expr("sum(n_takeovers) AS n_switches"),
            expr("min_by(selected_model, last_win_age) AS latest_model"),
            expr("coalesce(min(last_takeover_age), sum(n_wins)) AS latest_streak"),
            expr("max_by(selected_model, struct(n_wins, -last_win_age)) AS top_model"),
            expr("max(n_wins) / sum(n_wins) AS top_model_share"),
        )
    )


def summarize_sweep(winners: DataFrame) -> DataFrame:
    """Compute the SKU count and volume share for each holdout and selected model."""
    return (
        winners.groupBy("holdout_weeks", "selected_model")
        .agg(expr("count(*) AS n_skus"), expr("sum(total_actual) AS total_actual"))
        .selectExpr(
            "*",
            "100 * total_actual / sum(total_actual) OVER (PARTITION BY holdout_weeks) AS pct_volume",
        )
        .withColumn("pct_volume", expr(round_half_away("pct_volume", 1)))
    )


def compute_sweep_forecastability(winners: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate the best models' extreme error rates by holdout and quartile, with an 'all' quartile rollup."""
    return (
        _with_extreme_rate(winners, settings)
        .withColumn("sales_category", expr("explode(array(sales_category, 'all'))"))
        .groupBy("holdout_weeks", "sales_category")
        .agg(
            expr("count(*) AS n_skus"),
            expr("avg(extreme_rate) AS mean_extreme_rate"),
            expr("count_if(is_hard) AS n_hard_skus"),
            expr("count_if(is_hard) / count(*) AS hard_share"),
        )
    )


def classify_sku_forecastability(
    winners: DataFrame, n_holdouts: int, settings: Settings
) -> DataFrame:
    """Summarize forecastability per SKU and flag SKUs that are hard to forecast at all ``n_holdouts`` holdouts."""
    return (
        _with_extreme_rate(winners, settings)
        .repartition("sku")
        .groupBy("sku")
        .agg(
            expr("count(*) AS n_settings"),
            expr("count_if(is_hard) AS n_hard_settings"),
            expr("min(extreme_rate) AS min_extreme_rate"),
            expr("max(extreme_rate) AS max_extreme_rate"),
            expr("count(DISTINCT selected_model) AS n_winning_models"),
            expr(f"count_if(is_hard) = {n_holdouts} AS always_hard"),
        )
    )


def _with_extreme_rate(winners: DataFrame, settings: Settings) -> DataFrame:
    return winners.selectExpr(
        "*",
        f"{WINNER_EXTREME_RATE} AS extreme_rate",
        f"{WINNER_EXTREME_RATE} >= {literal(settings.hard_extreme_rate)} AS is_hard",
    )
