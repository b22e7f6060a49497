"""Test text statistics against a pure-Python reference, and the robust fit against known distributions."""

import re
from collections import Counter

import numpy as np
import pytest

from cartoncast.llm.quality_rules import apply_quality_rules, text_statistics
from cartoncast.llm.queries import quality_verdicts
from cartoncast.llm.robust import RobustFit, chi_square_quantile
from tests.llm.texts import documents, generate_text

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_boundary_cases(spark):
    texts = [
        "",
        "a " * 8,
        "a " * 9,
        "x\nx\r\nx\n \n \n\n",
        "😀\xa0é\x0b<#>",
        "a b c d e f g h X a b c d e f g h Y",
    ]
    rows = sorted(
        text_statistics(documents(spark, texts))
        .select("doc_id", *COUNT_COLUMNS)
        .collect()
    )
    assert [row[1:] for row in rows] == list(map(plain_counts, texts))
    assert [row.n_repeat_words for row in rows] == [0, 0, 9, 0, 0, 16]


def test_chi_square_quantiles():
    assert [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.999, 7),
    ] == pytest.approx([3.8415, 24.3219], abs=1e-4)


def test_robust_fit_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    true_covariance = np.array([[400.0, 360], [360, 400]])
    inliers = rng.multivariate_normal([50, -20], true_covariance, 2000)
    # Only about two standard deviations out on each axis, but far from the inliers' principal axis.
    outliers = rng.normal([90, -60], 5, (1000, 2))
    rows = [("mixed", *point) for point in np.vstack([inliers, outliers]).tolist()]
    rows += [("shifted", *point) for point in (inliers + 1000).tolist()] + [
        ("single", 1.0, 2.0)
    ]
    points = spark.createDataFrame(rows, "cohort string, x0 double, x1 double")
    fit = RobustFit(2)
    estimates = fit.estimates(points)
    estimates_by_cohort = {row.cohort: row for row in estimates.collect()}
    for cohort, center in (("mixed", [50, -20]), ("shifted", [1050, 980])):
        covariance = np.linalg.inv(
            np.reshape(estimates_by_cohort[cohort].precision, (2, 2))
        )
        assert estimates_by_cohort[cohort].center == pytest.approx(center, abs=2)
        assert covariance == pytest.approx(true_covariance, rel=0.15)
        assert estimates_by_cohort[cohort].log_det == pytest.approx(
            np.log(np.linalg.det(covariance))
        )
    assert estimates_by_cohort["single"].center == [1, 2]
    assert (
        1000
        <= fit.distances(points, estimates)
        .filter("cohort = 'mixed' AND distance > 13.8")
        .count()
        <= 1010
    )


def test_detects_outliers_per_language_and_source(spark):
    def generate_table_text(seed):
        return generate_text(seed, 60).replace(" ", " | ")

    rows = [
        (seed, generate_text(seed, 40 + 9 * seed), "en", "web") for seed in range(40)
    ]
    rows += [(seed, generate_table_text(seed), "en", None) for seed in range(100, 130)]
    rows += [
        (200, generate_table_text(200)),
        (201, generate_text(201, 90).upper()),
        (202, generate_text(202, 19)),
    ]
    rejected = (
        apply_quality_rules(documents(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "base_failed")
    )
    assert dict(rejected.collect()) == {200: False, 201: False, 202: True}


def test_sample_documents_match_reference_counts_and_labels(
    spark, data_dir, sample_texts, sample_labels
):
    rows = {row.doc_id: row for row in quality_verdicts(spark, data_dir).collect()}
    assert {doc_id: row[1:6] for doc_id, row in rows.items()} == {
        k: plain_counts(v) for k, v in sample_texts.items()
    }
    for row in rows.values():
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    base_passed_rows = [
        rows[doc_id] for doc_id in sample_labels if not rows[doc_id].base_failed
    ]
    confusion = Counter(
        (sample_labels[row.doc_id]["quality"], row.kept) for row in base_passed_rows
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, False] > confusion[0, True]
    )


def test_handles_edge_cases_and_empty_input(awkward, awkward_docs, no_docs):
    rows = apply_quality_rules(awkward_docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in awkward)
    assert {row.doc_id for row in rows if not row.kept} == {2, 3, 4, 10}
    assert apply_quality_rules(no_docs).collect() == []
