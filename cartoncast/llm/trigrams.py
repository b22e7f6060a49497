"""Trigram inverted index and Boolean trigram queries for prefiltering regex searches (Cox 2012).

A trigram is three bytes of lowercased text. Each posting is a bitmap over a block of 64 consecutive document ids,
so intersections and unions are bitwise operations, and a trigram found in every document does not cause key skew.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from re import _parser as regex_syntax
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cartoncast.functions.literals import literal
from cartoncast.llm.corpus import DOC_KEY_EXPR

BLOCK_EXPR = "shiftright(doc, 6) AS block"
DOC_BIT_EXPR = "shiftleft(1L, CAST(doc & 63 AS INT))"

_STEP_BYTES = 4096
# Above these limits, expanding a subpattern into exact strings costs more than the extra filtering saves.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_EXACT_STRINGS = 64
# Syntax that Java and Python parse differently: nested and intersected character classes, \v, and octal escapes.
_JAVA_ONLY_SYNTAX = re.compile(r"&&|\\[v0]|\[(?:\\.|[^\]\\])*\[")


class Clause(NamedTuple):
    """A conjunction (``&``) or disjunction (``|``) of subqueries."""

    operator: str
    operands: frozenset


# A trigram, a clause, or None to match any text.
Query = str | Clause | None


def build_trigram_index(
    docs: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``bits``), optionally restricted to the given ``trigrams``.

    Texts with the same id share a bit, which can cause false positives but never false negatives.
    """
    last_position = "greatest(length(data) - 2, 1)"
    trigrams_df = (
        docs.selectExpr(
            DOC_KEY_EXPR, "CAST(lower(coalesce(text, '')) AS BINARY) AS data"
        )
        .selectExpr(
            "*", f"explode(sequence(1, {last_position}, {_STEP_BYTES})) AS first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_STEP_BYTES - 1}, {last_position}))) AS position",
        )
        .selectExpr(
            "doc", BLOCK_EXPR, "CAST(substring(data, position, 3) AS STRING) AS trigram"
        )
    )
    should_index = (
        expr("octet_length(trigram) = 3")
        if trigrams is None
        else col("trigram").isin(sorted(trigrams))
    )
    return (
        trigrams_df.filter(should_index)
        .groupBy("trigram", "block")
        .agg(expr(f"bit_or({DOC_BIT_EXPR}) AS bits"))
    )


def find_candidate_blocks(index_df: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` with a ``candidates`` array holding one bitmap of matching documents per query."""
    postings_df = index_df.filter(
        col("trigram").isin(sorted(collect_trigrams(*queries)))
    )
    blocks_df = postings_df.groupBy("block").agg(
        expr("map_from_entries(collect_list(struct(trigram, bits))) AS postings")
    )
    return blocks_df.selectExpr(
        "block", f"array({', '.join(map(_to_bitmap_expr, queries))}) AS candidates"
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that matches the Java regex.

    Return None (no filtering) for syntax that Python does not support or parses differently.
    """
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return None
    try:
        nodes = regex_syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return None
    return _to_match_query(*_analyze_sequence(nodes))


def collect_trigrams(*queries: Query) -> set[str]:
    """Return all trigrams referenced by the queries."""
    trigrams = set()
    for query in filter(None, queries):
        trigrams |= (
            {query} if isinstance(query, str) else collect_trigrams(*query.operands)
        )
    return trigrams


def _to_bitmap_expr(query: Query) -> str:
    if isinstance(query, str):
        return f"coalesce(postings[{literal(query)}], 0L)"
    return (
        f"({f' {query.operator} '.join(sorted(map(_to_bitmap_expr, query.operands)))})"
    )


def _analyze_sequence(nodes: Iterable) -> tuple[set[str] | None, Query]:
    """Return ``(strings, None)`` if the regex nodes match a small set of exact strings, otherwise ``(None, query)``."""
    strings, conjuncts, is_exact = {""}, [], True
    for node in nodes:
        node_strings, query = _analyze_node(*node)
        if (
            node_strings is not None
            and len(strings) * len(node_strings) <= _MAX_EXACT_STRINGS
        ):
            strings = {prefix + suffix for prefix in strings for suffix in node_strings}
        else:
            conjuncts += [_to_match_query(strings, None), query]
            strings, is_exact = node_strings or {""}, False
    return (
        (strings, None)
        if is_exact
        else (None, _combine_queries("&", [*conjuncts, _to_match_query(strings, None)]))
    )


def _analyze_node(opcode, value) -> tuple[set[str] | None, Query]:
    match opcode.name, value:
        case "LITERAL", code if code < 128:
            return {chr(code).lower()}, None
        case "RANGE", (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}, None
        case "IN", members:
            chars, _ = _analyze_alternation([[member] for member in members])
            return (
                chars if chars and len(chars) <= _MAX_CHAR_CLASS_SIZE else None
            ), None
        case "BRANCH", (_, branches):
            return _analyze_alternation(branches)
        case "SUBPATTERN", (*_, nodes):
            return _analyze_sequence(nodes)
        case (
            ("MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT"),
            (min_repeats, max_repeats, nodes),
        ):
            if max_repeats <= 3:
                return _analyze_alternation(
                    [
                        list(nodes) * repeats
                        for repeats in range(min_repeats, max_repeats + 1)
                    ]
                )
            return None, _to_match_query(
                *_analyze_sequence(list(nodes) * min(min_repeats, 3))
            )
        case (("AT" | "ASSERT" | "ASSERT_NOT"), _):
            return {""}, None
    return None, None


def _analyze_alternation(branches: Iterable) -> tuple[set[str] | None, Query]:
    results = [_analyze_sequence(branch) for branch in branches]
    if all(strings is not None for strings, _ in results):
        return set().union(*(strings for strings, _ in results)), None
    return None, _combine_queries("|", [_to_match_query(*result) for result in results])


def _to_match_query(strings: set[str] | None, query: Query) -> Query:
    if strings is None:
        return query
    return _combine_queries(
        "|",
        [
            _combine_queries("&", [text[i : i + 3] for i in range(len(text) - 2)])
            for text in strings
        ],
    )


def _combine_queries(operator: str, queries: list[Query]) -> Query:
    if operator == "|" and None in queries:
        return None
    operands = set()
    for query in filter(None, queries):
        operands |= (
            query.operands
            if isinstance(query, Clause) and query.operator == operator
            else {query}
        )
    return (
        Clause(operator, frozenset(operands))
        if len(operands) > 1
        else next(iter(operands), None)
    )
