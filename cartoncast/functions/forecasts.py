"""Model-independent rules for capping and evaluating forecasts."""

from __future__ import annotations

from cartoncast.functions.literals import literal
from cartoncast.functions.numbers import round_to_nine_decimals
from cartoncast.settings import Settings


def capped(value: str, multiplier: str) -> str:
    """Cap a forecast at ``multiplier`` times ``winsor_ref_p75``, if not null, then floor it at 0."""
    return f"greatest(least({value}, {multiplier} * winsor_ref_p75), 0D)"


def in_order_window(week: str, settings: Settings) -> str:
    """Check whether ``week`` is within the buyers' order window, measured from ``train_end_week``."""
    return f"datediff({week}, train_end_week) <= {7 * settings.horizon_weeks}"


def is_well_stocked(settings: Settings) -> str:
    """Check whether a week has few enough stockout days to treat its demand as observed rather than estimated."""
    return f"low_stock_days <= {settings.max_low_stock_days}"


def is_extreme_miss(predicted: str, actual: str, settings: Settings) -> str:
    """Flag extreme forecast errors, using relative error if demand is positive and predicted cartons otherwise."""
    relative_error = round_to_nine_decimals(
        f"try_divide(abs({predicted} - {actual}), {actual})"
    )
    return (
        f"if({round_to_nine_decimals(actual)} > 0, {relative_error} > {literal(settings.extreme_ape)}, "
        f"{round_to_nine_decimals(predicted)} >= {literal(settings.extreme_zero_week_qty)})"
    )
