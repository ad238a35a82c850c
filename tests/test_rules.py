"""Hand-made rows for each rule of the report, rating-word and numeric jobs.

All rows below are invented for these tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from plaudit.operators import numeric as N
from plaudit.operators import products as P
from plaudit.operators import words as W
from plaudit.sources.key_counts import parse_key_count_lines, split_rating_keys
from plaudit.sources.review_tsv import (
    HEADER_LINE,
    parse_review_lines,
    review_tsv_validation_summary,
)

EDGE_SCHEMA = (
    "product_title STRING, star_rating INT, verified_purchase STRING, "
    "review_headline STRING, review_body STRING"
)
EDGE_ROWS = [
    ("Solar Robot", 5, "Y", "Sturdy robot", "sturdy robot robot gears"),
    ("Solar Robot", 4, "Y", None, "gears  gears! tiny"),
    ("Solar Robot", 1, "N", "awful", "awful awful awful"),
    ("solar robot", 3, "Y", "plain", "the the plain"),
    ("Tin Top", 2, "Y", "ok", "it is ok"),
    ("Tin Top", 2, "Y", "ok", "it's bad"),
    (None, 5, "Y", "ghost", "ghost"),
    (None, 5, "Y", "ghost", None),
]
STOP = ["the", "it", "is", "s", "a", "ok"]


def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_report_keeps_ties_title_case_and_punctuation(spark):
    got = rows(P.product_review_report(edge(spark), min_reviews=2), "product_title", "word")
    # "robot" and "sturdy" pieces of the title are excluded only as whole pieces;
    # "gears!" differs from "gears"; the unverified row and NULL titles are out.
    assert got == [
        ("Solar Robot", 4.5, 2, "gears", 2),
        ("Solar Robot", 4.5, 2, "sturdy", 2),
    ]


def test_report_threshold_is_inclusive(spark):
    assert P.product_review_report(edge(spark), min_reviews=3).count() == 0
    assert P.product_review_report(edge(spark), min_reviews=2).count() == 2


def test_report_dealt_out_by_product_is_the_same(spark, monkeypatch):
    # Two marketplaces and none; "Solar Robot" has more reviews than one task gets.
    places = spark.createDataFrame([("US", 1), ("US", 2), ("DE", 1), (None, 1)], "marketplace STRING, copy INT")
    reviews = edge(spark).crossJoin(places).drop("copy")
    reviews = reviews.unionByName(reviews.where("star_rating = 4").withColumn("star_rating", F.lit(None).cast("int")))
    keys = ("marketplace", "product_title")
    expected = rows(P.product_review_report(reviews, 2, keys=keys), *keys, "word")
    assert {row[0] for row in expected} == {"US", "DE", None}
    for most, frames in ((100, 1), (4, 2), (1, 2)):
        monkeypatch.setattr(P, "REVIEWS_PER_TASK", most)
        assert len(P.deal_out_by_product(P.verified_reviews(reviews), keys)) == frames
        assert rows(P.product_review_report(reviews, 2, keys=keys, by_product=True), *keys, "word") == expected
    assert P.product_review_report(reviews.where("false"), keys=keys, by_product=True).count() == 0


def test_top_word_by_rating_single_winner(spark):
    stops = spark.createDataFrame([(w,) for w in STOP], "word STRING")
    got = rows(W.top_word_by_rating(edge(spark), stops), "star_rating")
    assert got == [
        (1, "awful", 3),
        (2, "bad", 1),
        (3, "plain", 1),
        (4, "gears", 2),
        (5, "robot", 2),
    ]


def test_stop_words_as_list_or_table_agree(spark):
    stops = spark.createDataFrame([(w,) for w in STOP], "word STRING")
    a = rows(W.word_count_by_rating(edge(spark), stops), "star_rating", "word")
    b = rows(W.word_count_by_rating(edge(spark), STOP), "star_rating", "word")
    assert a == b


def test_half_up_rounding(spark):
    df = spark.createDataFrame(
        [("A", r, "Y", None, "zzzzz") for r in (4, 4, 4, 5)]
        + [("B", r, "Y", None, "zzzzz") for r in (4, 5, 4, 5, 4, 5, 4, 4)],
        EDGE_SCHEMA,
    )
    stats = dict(
        (r.product_title, r.avg_rating)
        for r in P.product_rating_stats(P.verified_reviews(df)).collect()
    )
    assert stats == {"A": 4.3, "B": 4.4}


def test_report_sorts_by_rounded_average(spark):
    a = [("A", 4, "Y", None, "alpha")] * 14 + [("A", 5, "Y", None, "alpha")] * 11
    b = [("B", 4, "Y", None, "bravo")] * 32 + [("B", 5, "Y", None, "bravo")] * 18
    report = P.product_review_report(spark.createDataFrame(a + b, EDGE_SCHEMA))
    ordered = [tuple(r) for r in report.orderBy(*P.report_order()).collect()]
    # 4.44 rounds to 4.4 and 4.36 rounds to 4.4: the larger review count wins.
    assert [r[0] for r in ordered] == ["B", "A"]
    assert [r[1] for r in ordered] == [4.4, 4.4]


def _lines(spark, lines, file_name="f1.tsv"):
    data = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "file_name STRING, line_no BIGINT, line STRING")


def _fields(*values):
    return "\t".join(values)


GOOD = _fields(
    "US", "11", "R1", "P1", "7", '"Unclosed title', "Toys", "5", "1", "2", "N", "Y",
    "head", "body text", "2015-08-31",
)


def test_tsv_parsing_rules(spark):
    short = _fields("US", "12", "R2", "P2", "8", "Short", "Toys", "x", "0", "0")
    bad_rating = GOOD.replace("\t5\t", "\tx\t").replace("R1", "R3")
    spaced = GOOD.replace("\t5\t", "\t 4\t").replace("R1", "R4") + "\r"
    lines = [HEADER_LINE, GOOD, "", HEADER_LINE, short, bad_rating, spaced]
    parsed = parse_review_lines(_lines(spark, lines)).orderBy("line_no").collect()
    assert [r.line_no for r in parsed] == [2, 5, 6, 7]
    first, short_row, bad, ok = parsed
    assert first.product_title == '"Unclosed title'
    assert first.review_date.isoformat() == "2015-08-31"
    assert first.quarantine_reason is None
    assert short_row.star_rating is None and short_row.review_body is None
    assert short_row.quarantine_reason.startswith("expected 15 fields")
    assert bad.star_rating is None and "star_rating" in bad.quarantine_reason
    assert ok.star_rating == 4 and ok.quarantine_reason is None
    assert ok.review_date is not None


def test_validation_summary_counts_add_up(spark):
    short = _fields("US", "12", "R2")
    bad = GOOD.replace("2015-08-31", "2015-02-30")
    lines = [HEADER_LINE, GOOD, "", HEADER_LINE + "\r", short, bad]
    got = review_tsv_validation_summary(_lines(spark, lines)).collect()[0]
    assert (got.total_lines, got.header_lines, got.empty_lines) == (6, 2, 1)
    assert (got.short_lines, got.bad_value_lines, got.good_lines) == (1, 1, 1)


def test_saved_counts_are_compared_not_summed(spark):
    lines = spark.createDataFrame(
        [("5great\t9",), ("5great\t9",), ("5good\t10",), ("5\t99",), ("9odd\t50",),
         ("4fine\t12x",), ("",), ("4fine\t 3 ",), ("4able\t3",), ("no tab",)],
        "line STRING",
    )
    got = rows(W.argmax_word(split_rating_keys(parse_key_count_lines(lines))), "star_rating")
    assert got == [(4, "able", 3), (5, "good", 10)]


def test_numeric_ranges_are_true_extremes(spark):
    lines = spark.createDataFrame(
        [("1.5,-2,3e9",), ("4,-7,4e9",), ("NaN,-3",), ("",), (" +2 ,n/a,",)], "line STRING"
    )
    got = rows(N.column_min_max(lines), "column_index")
    assert got == [(1, 1.5, 4.0), (2, -7.0, -2.0), (3, 3e9, 4e9)]
    stats = {r.column_index: r for r in N.column_summary_stats(lines).collect()}
    assert stats[1].numeric_count == 3 and stats[1].other_count == 1
    assert stats[3].other_count == 1


def test_numeric_cells_keep_nan_and_null(spark):
    lines = spark.createDataFrame([("NaN, x ,1e2",)], "line STRING")
    got = N.numeric_cells(lines).orderBy("column_index").collect()
    assert got[0].value != got[0].value
    assert got[1].value is None
    assert got[2].value == 100.0


def test_keywords_keep_order_and_repeats(spark):
    df = spark.createDataFrame(
        [("R1", "Blue Kettle", "Y", "kettle works great", "Works great, works great!")],
        "review_id STRING, product_title STRING, verified_purchase STRING, "
        "review_headline STRING, review_body STRING",
    )
    got = P.review_keywords_table(df).collect()[0].words
    assert got == ["works", "great", "works", "great,", "works", "great!"]
