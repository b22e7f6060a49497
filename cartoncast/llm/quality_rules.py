"""Rule-based quality filtering in Spark SQL: two fixed rules plus robust outlier detection per language and source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartoncast.functions.literals import literal
from cartoncast.llm.corpus import checkpoint_table
from cartoncast.llm.robust import RobustFit, chi_square_quantile

STATISTICS = (
    "n_words",
    "n_distinct_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_WINDOW_WORDS = 8

# Variance-stabilizing transforms of the statistics, each paired with its scale (the smallest meaningful difference).
_FEATURES = (
    ("ln(n_words)", 1.0),
    ("ln(word_chars / n_words)", 0.1),
    ("ln(1 + n_distinct_words) / ln(1 + n_words)", 0.04),
    ("asin(sqrt(n_symbols / word_chars))", 0.04),
    ("asin(sqrt(n_capitals / word_chars))", 0.08),
    ("asin(sqrt(n_dup_lines / n_lines))", 0.2),
    ("asin(sqrt(n_repeat_words / n_words))", 0.2),
)


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    false_positive_rate: float = 0.001,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics``, ``base_failed``, ``kept`` and ``distance``.

    A document fails the base rules if it has too few words or too many in repeated windows; null and empty texts
    always fail. The rest are fitted per (language, source) cohort, with null treated as a regular grouping value,
    and rejected if their squared Mahalanobis ``distance`` exceeds the chi-square critical value for
    ``false_positive_rate``. Cohorts of eight or fewer rows are too small to have outliers. Duplicate rows are
    counted and returned separately. Other columns are ignored, and empty input returns no rows.
    """
    failed_expr = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words OR n_words = 0"
    stats_df = checkpoint_table(text_statistics(docs), "text-statistics").selectExpr(
        "*", f"{failed_expr} AS base_failed"
    )
    feature_exprs = (
        f"{feature} / {scale}D AS x{axis}"
        for axis, (feature, scale) in enumerate(_FEATURES)
    )
    features_df = stats_df.filter("NOT base_failed").selectExpr(
        "*", "to_json(struct(lang, source)) AS cohort", *feature_exprs
    )
    features_df = checkpoint_table(features_df, "text-features")

    estimator = RobustFit(len(_FEATURES))
    kept_expr = f"distance <= {chi_square_quantile(1 - false_positive_rate, estimator.dimensions)} AS kept"
    columns = ["doc_id", *STATISTICS, "base_failed"]
    scored_df = estimator.distances(
        features_df, estimator.estimates(features_df)
    ).selectExpr(*columns, kept_expr, "distance")
    return scored_df.unionByName(
        stats_df.filter("base_failed").selectExpr(
            *columns, "false AS kept", "NULL AS distance"
        )
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts over each document's full text, without a shuffle.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines, ``n_dup_lines`` counts those that
    duplicate an earlier line, and ``n_repeat_words`` counts words in any 8-word window that occurs more than once.
    """
    keys = ["doc_id", "lang", "source"]
    df = docs.selectExpr(*keys, "coalesce(text, '') AS text").selectExpr(
        *keys,
        f"array_remove(split(text, {literal(_WHITESPACE_PATTERN)}), '') AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE {literal(_WORD_PATTERN)}) AS lines",
        f"regexp_count(text, {literal(_SYMBOL_PATTERN)}) AS n_symbols",
        f"regexp_count(text, {literal(_UPPERCASE_PATTERN)}) AS n_capitals",
    )
    # Build window hashes by repeatedly doubling the width. This is cheap and lets most texts skip exact comparison.
    df = df.selectExpr("*", "words AS hashes1")
    width = 1
    while width < _WINDOW_WORDS:
        hash_column = f"hashes{width}"
        n_pairs = f"greatest(size(hashes{width}) - {width}, 0)"
        slices_expr = f"slice({hash_column}, 1, {n_pairs}), slice({hash_column}, {width + 1}, {n_pairs})"
        width *= 2
        df = df.selectExpr(
            "*",
            f"zip_with({slices_expr}, (head, tail) -> xxhash64(head, tail)) AS hashes{width}",
        )
    hash_column = f"hashes{width}"
    window_text_expr = f"concat_ws(' ', {', '.join(f'words[start + {offset}]' for offset in range(_WINDOW_WORDS))})"
    windows_expr = f"""if(size(array_distinct({hash_column})) < size({hash_column}),
        sort_array(transform({hash_column}, (hash, start) -> struct(hash, {window_text_expr} AS spelled, start))), NULL)"""
    is_repeated_expr = "(w, i) -> w.spelled = get(windows, i - 1).spelled OR w.spelled = get(windows, i + 1).spelled"
    end_expr = f"start + {_WINDOW_WORDS}"
    repeat_count_expr = f"""aggregate(sort_array(filter(windows, {is_repeated_expr}).start), struct(0 AS n, 0 AS end),
        (seen, start) -> struct(seen.n + {end_expr} - greatest(start, seen.end), {end_expr})).n"""
    count_exprs = {
        "n_words": "size(words)",
        "n_distinct_words": "size(array_distinct(words))",
        "word_chars": "length(concat_ws('', words))",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"coalesce({repeat_count_expr}, 0)",
        "n_lines": "size(lines)",
    }
    df = df.selectExpr("*", f"{windows_expr} AS windows")
    return df.selectExpr(
        *keys,
        *(
            f"CAST({count_exprs.get(name, name)} AS BIGINT) AS {name}"
            for name in STATISTICS
        ),
    )
