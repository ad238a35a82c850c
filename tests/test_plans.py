"""Physical plans: work stays in the JVM, filters and columns reach the scan,
per-group top rows are limited before the shuffle, and nothing pairs all rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_dir
from plaudit.operators import numeric as N
from plaudit.operators import products as P
from plaudit.operators import profiles as S
from plaudit.operators import quality as Q
from plaudit.operators import words as W
from plaudit.plans.report import product_review_report_by_marketplace_job
from plaudit.sources.review_tsv import parse_review_lines
from plaudit.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_dir("sf0.01")
    return {
        name: read_table(spark, folder, name)
        for name in ("product_reviews", "review_tsv_lines", "metric_lines", "stop_words")
    }


def plans(tables):
    reviews, stops = tables["product_reviews"], tables["stop_words"]
    return {
        "report": P.product_review_report(reviews),
        "tsv_report": P.product_review_report(parse_review_lines(tables["review_tsv_lines"])),
        "top_word": W.top_word_by_rating(reviews, stops),
        "bigram": W.top_bigram_by_rating(reviews, stops),
        "ranges": N.column_min_max(tables["metric_lines"]),
        "rolling": S.rolling_product_rating(reviews),
        "deviation": S.customer_rating_deviation(reviews),
        "duplicates": Q.duplicate_review_ids(reviews),
        "top_products": S.category_top_products(reviews),
    }


def test_no_python_rows_or_cross_products(tables):
    for name, df in plans(tables).items():
        text = plan_text(df)
        for bad in FORBIDDEN:
            assert bad not in text, f"{name} plan contains {bad}"


def test_group_limits_run_before_the_shuffle(tables):
    for name in ("report", "top_word", "bigram", "top_products"):
        text = plan_text(plans(tables)[name])
        assert "WindowGroupLimit" in text and "Partial" in text, name


def test_report_scan_reads_only_needed_columns_with_pushed_filter(tables):
    text = plan_text(plans(tables)["report"])
    assert "EqualTo(verified_purchase,Y)" in text
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert scans
    for line in scans:
        for unused in ("review_id", "customer_id", "product_category", "review_date", "helpful_votes"):
            assert unused not in line


def exchange_inputs(text: str) -> list[str]:
    """The ``Input`` line of every Exchange node in a formatted plan."""
    lines = text.splitlines()
    return [
        lines[i + 1] for i, line in enumerate(lines[:-1])
        if line.startswith("(") and line.split(") ", 1)[-1].strip() == "Exchange"
    ]


def test_duplicate_ids_shuffle_only_fingerprints(tables):
    text = plan_text(plans(tables)["duplicates"])
    inputs = exchange_inputs(text)
    assert inputs
    assert "sha2" in text
    assert not [line for line in inputs if "review_body" in line or "review_headline" in line]


def test_marketplace_report_shuffles_texts_instead_of_words(spark):
    text = plan_text(product_review_report_by_marketplace_job(spark, data_dir("sf0.01")))
    inputs = exchange_inputs(text)
    assert [line for line in inputs if "review_body" in line]
    assert not [line for line in inputs if "word#" in line or ", word" in line]
