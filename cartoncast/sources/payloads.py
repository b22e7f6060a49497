"""Parse raw JSON payloads from the shop's API."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartoncast.functions.literals import literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'damage')"
)


def parse_payloads(payloads: DataFrame, body_schema: str) -> DataFrame:
    """Parse ``body`` into a ``content`` struct with the given schema, or null if any part of it is malformed.

    Spark's parser stops after the first JSON value. To detect trailing content, wrap the body and its hash in an
    array and require exactly two elements, ending in the hash. This sentinel is safe: no body can contain its own hash.
    """
    sentinel = "sha2(body, 256)"
    array_expr = f"""from_json(concat('[', body, ',"', {sentinel}, '"]'), 'array<string>', {_STRICT_JSON_OPTIONS}) AS listed"""
    # Nest the body in a field to require an object; at the top level, the parser also accepts a one-element array.
    envelope_schema = literal(f"content {body_schema}, damage string")
    parsed_expr = f"""from_json(concat('{{"content":', body, '}}'), {envelope_schema}, {_STRICT_JSON_OPTIONS}) AS parsed"""
    is_valid = (
        f"size(listed) = 2 AND get(listed, 1) = {sentinel} AND parsed.damage IS NULL"
    )
    content_expr = f"CASE WHEN {is_valid} THEN parsed.content END AS content"
    return payloads.selectExpr("*", array_expr, parsed_expr).selectExpr(
        "payload_id", "body", content_expr
    )
