"""Float rounding and comparison helpers that keep results independent of distributed summation order."""

from __future__ import annotations


def round_half_away(value: str, decimals: int) -> str:
    """Round half away from zero. Values within 1e-9 of a midpoint are treated as ties."""
    scale = f"{10**decimals}D"
    rounded = f"CAST(signum({value}) AS BIGINT) * floor((abs({value}) + 1e-9D) * {scale} + 0.5D) / {scale}"
    return f"CASE WHEN abs({value}) < 1e15D THEN {rounded} ELSE {value} END"


def round_to_nine_decimals(value: str) -> str:
    """Round to nine decimals to remove floating-point noise before comparing or sorting."""
    return f"(rint(({value}) * 1e9D) / 1e9D)"


def is_finite(value: str) -> str:
    """Check whether a value is neither NaN nor infinite. Null input yields null."""
    return f"abs({value}) < double('Infinity')"
