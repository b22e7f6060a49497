"""Data skew tests: a hot key with a third of the rows must not overload a task or cause data loss."""

from cartoncast.operators import daily, orders, stock, vintages
from tests.support import SETTINGS, forecast, make_df, make_order_line, collect_tuples

N_ROWS, N_DAYS = 300_000, 200
SKU = "if(id % 3 = 0, 'hot', string(id % 997))"


def replicate_row(template_df):
    """Replicate a synthetic row ``N_ROWS`` times with sequential IDs, across several partitions."""
    return template_df.selectExpr(
        "*", f"explode(sequence(1, {N_ROWS})) AS id"
    ).repartition(8, "id")


def test_hot_sku_is_preaggregated_to_one_row_per_day(spark):
    lines_df = replicate_row(
        make_df(spark, "order_lines", [make_order_line()])
    ).selectExpr(
        "* EXCEPT (sku, order_date)",
        f"{SKU} AS sku",
        f"order_date + id % {N_DAYS} AS order_date",
    )
    readings_df = lines_df.selectExpr(
        "sku",
        "order_date AS snapshot_date",
        "0L AS inventory_qty",
        "0D AS stock_in_days",
    )
    days_df = daily.eventful_days(
        orders.demand_lines(lines_df), stock.filter_stockout_readings(readings_df)
    )
    assert days_df.filter("sku = 'hot'").count() == N_DAYS
    totals = collect_tuples(
        daily.daily_demand(days_df, SETTINGS),
        "sum(net_qty_raw)",
        "sum(if(sku = 'hot', net_qty_raw, 0))",
    )
    assert totals == [(N_ROWS, N_ROWS // 3)]


def test_rejects_all_conflicting_forecasts_for_hot_key(spark):
    deliveries_df = replicate_row(
        make_df(spark, "forecast_vintages", [forecast()])
    ).selectExpr(
        "* EXCEPT (sku, forecast_value, id)",
        f"{SKU} AS sku",
        "if(id % 3 = 0, id, 1D) AS forecast_value",
    )
    deduplicated_df = vintages.deduplicate_valid_forecasts(deliveries_df)
    assert (
        vintages.rejected_forecasts(deliveries_df, deduplicated_df).count()
        == N_ROWS // 3
    )
    assert collect_tuples(
        deduplicated_df.filter(vintages.IS_ACCEPTED), "sum(n_copies)"
    ) == [(N_ROWS - N_ROWS // 3,)]
