"""Normalisation and parsing of SKU codes, brands and product titles."""

from __future__ import annotations

from cartoncast.functions.literals import literal
from cartoncast.functions.text import trim_whitespace

# One product changed its SKU prefix and flavour name; its history is mapped to the new values.
OLD_SKU_PREFIX, NEW_SKU_PREFIX = "90939", "91386"
OLD_FLAVOUR = "SOUR PEACH ICE"
NEW_FLAVOUR = "TANGY PEACH ICE"
# Identifies a secondary listing of the same product.
SECOND_LISTING_SUFFIX = "-LK"
# Fallback key for SKUs with a missing brand or category.
UNKNOWN_KEY = "unknown"
# Annotations to strip from brand names: the listing prefix, bracketed notes and unmatched closing parentheses.
_BRAND_ANNOTATION_PATTERN = r"^LK|\([^)]*\)|\[[^\]]*\]|\)"
# Captures units per carton, e.g. "(10 PCS/C)".
_PACK_SIZE_PATTERN = r"(?i)\([\h\v]*([0-9]+)[\h\v]*PCS?/C"


def current_sku(sku: str) -> str:
    """Replace the legacy SKU prefix with the current one."""
    remapped_sku = (
        f"concat({literal(NEW_SKU_PREFIX)}, substr({sku}, {len(OLD_SKU_PREFIX) + 1}))"
    )
    return f"if(startswith({sku}, {literal(OLD_SKU_PREFIX)}), {remapped_sku}, {sku})"


def business_sku(sku: str) -> str:
    """Strip the secondary listing suffix to get the base SKU that buyers order."""
    base_sku = f"substr({sku}, 1, length({sku}) - {len(SECOND_LISTING_SUFFIX)})"
    return f"if(endswith({sku}, {literal(SECOND_LISTING_SUFFIX)}), {base_sku}, {sku})"


def current_flavour(title: str) -> str:
    """Replace the legacy flavour name in a title with the current one."""
    return f"replace({title}, {literal(OLD_FLAVOUR)}, {literal(NEW_FLAVOUR)})"


def brand_base(brand: str) -> str:
    """Strip annotations from a brand name, then trim and uppercase it."""
    cleaned_brand = f"regexp_replace({brand}, {literal(_BRAND_ANNOTATION_PATTERN)}, '')"
    return f"upper({trim_whitespace(cleaned_brand)})"


def brand_category_key(brand: str, category: str) -> str:
    """Build the ``BRAND_category`` key used to select the forecast scope."""
    return f"coalesce(concat({brand_base(brand)}, '_', {category}), {literal(UNKNOWN_KEY)})"


def sku_description(title: str, variant_title: str) -> str:
    """Format the description as ``TITLE_VARIANT``, or ``TITLE`` if the variant is blank."""
    suffix = f"coalesce(concat('_', nullif({trim_whitespace(variant_title)}, '')), '')"
    return f"upper(concat({trim_whitespace(title)}, {suffix}))"


def unit_conversion(title: str) -> str:
    """Extract units per carton from the title, defaulting to 1."""
    return f"coalesce(try_cast(regexp_extract({title}, {literal(_PACK_SIZE_PATTERN)}, 1) AS BIGINT), 1L)"
