"""Brand categories and filtering to the forecast scope."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cartoncast.functions.literals import literal, literal_list
from cartoncast.functions.products import UNKNOWN_KEY, brand_category_key, current_sku
from cartoncast.operators.joins import try_broadcast
from cartoncast.operators.orders import filter_customer_lines, classify_order_lines
from cartoncast.settings import Settings

# Each SKU is a short string, so the broadcast is at most tens of megabytes.
MAX_BROADCAST_SKUS = 1_000_000


def stage_product_categories(categories: DataFrame) -> DataFrame:
    """Deduplicate to one brand category per current SKU, keeping the first in sort order on conflict."""
    return (
        categories.groupBy(expr(f"{current_sku('sku')} AS sku"))
        .agg(expr("min(struct(brand, category_formatted)) AS kept"))
        .selectExpr(
            "sku",
            "kept.*",
            f"{brand_category_key('kept.brand', 'kept.category_formatted')} AS brand_category_key",
        )
    )


def build_scope_keys(scope: DataFrame, settings: Settings) -> DataFrame:
    """Return the brand categories in ``scope`` and ``settings.extra_scope``, upper-cased, as ``scope_key``."""
    if settings.extra_scope:
        extra_keys_expr = f"explode(array({literal_list(settings.extra_scope)})) AS brand_category_key"
        scope = scope.unionByName(scope.sparkSession.sql(f"SELECT {extra_keys_expr}"))
    return scope.selectExpr("upper(brand_category_key) AS scope_key")


def with_scope_key(df: DataFrame, staged_categories: DataFrame) -> DataFrame:
    """Add each SKU's upper-cased brand category as ``scope_key``.

    The key depends only on the category table, so scoping needs no second scan of the order lines.
    That table grows with the catalogue and has no broadcast hint; pass rows already aggregated by
    SKU and day to avoid a skewed join.
    """
    sku_scope_keys = staged_categories.selectExpr(
        "sku", "upper(brand_category_key) AS scope_key"
    )
    unknown_key = literal(UNKNOWN_KEY.upper())
    return df.join(sku_scope_keys, "sku", "left").withColumn(
        "scope_key", expr(f"coalesce(scope_key, {unknown_key})")
    )


class ScopeFilter:
    """Filter rows to the SKUs whose brand category is in scope.

    If the unknown category is in scope, so is every uncategorized SKU, and the filter anti-joins the excluded SKUs.
    """

    def __init__(
        self,
        staged_categories: DataFrame,
        scope_keys: DataFrame,
        max_skus: int = MAX_BROADCAST_SKUS,
    ) -> None:
        is_allowlist = scope_keys.filter(
            f"scope_key = {literal(UNKNOWN_KEY.upper())}"
        ).isEmpty()
        self._join = "left_semi" if is_allowlist else "left_anti"
        self._skus = staged_categories.join(
            scope_keys, expr("upper(brand_category_key) = scope_key"), self._join
        )
        self._few_skus = try_broadcast(self._skus.select("sku"), max_skus)

    def summed(
        self, aggregate_fn: Callable[..., DataFrame], *sources: DataFrame
    ) -> DataFrame:
        """Return the in-scope rows of ``aggregate_fn(*sources)``, which sums raw rows by SKU and day.

        If the SKU list can be broadcast, filter first so that out-of-scope SKUs are never shuffled.
        Otherwise, filter after aggregating to avoid a skewed join.
        """
        if self._few_skus is None:
            return self.keep(aggregate_fn(*sources))
        return aggregate_fn(*map(self.keep, sources))

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose SKU is in scope."""
        return df.join(
            self._skus if self._few_skus is None else self._few_skus, "sku", self._join
        )


def compute_scope_coverage(
    order_lines: DataFrame, staged_categories: DataFrame, scope_keys: DataFrame
) -> DataFrame:
    """Return the SKU count, demand and last order date for each brand category that is sold or in scope."""
    sku_totals = (
        classify_order_lines(filter_customer_lines(order_lines))
        .filter("verdict != 'service'")
        .groupBy(expr(f"{current_sku('sku')} AS sku"))
        .agg(
            expr(
                "sum(net_qty) FILTER (WHERE verdict = 'demand' AND order_date IS NOT NULL) AS net_qty"
            ),
            expr(
                "max(order_date) FILTER (WHERE verdict = 'demand') AS last_order_date"
            ),
        )
    )
    category_totals = (
        with_scope_key(sku_totals, staged_categories)
        .groupBy("scope_key")
        .agg(
            expr("count(*) AS n_skus"),
            expr("sum(net_qty) AS net_qty"),
            expr("max(last_order_date) AS last_order_date"),
        )
    )
    scope_flags = scope_keys.distinct().withColumn("in_scope", lit(True))
    return category_totals.join(scope_flags, "scope_key", "full").selectExpr(
        "scope_key AS brand_category_key",
        "coalesce(in_scope, false) AS in_scope",
        "coalesce(n_skus, 0) AS n_skus",
        "coalesce(net_qty, 0) AS net_qty",
        "last_order_date",
    )
