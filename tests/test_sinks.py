"""Write-then-read checks for every sink, including file counts and row order."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import data_dir, normalize
from plaudit.operators import quality as Q
from plaudit.plans import numeric, quality
from plaudit.sources.key_counts import scan_key_counts, split_rating_keys, write_key_counts
from plaudit.sources.review_tsv import HEADER_LINE, parse_review_lines, scan_reviews_tsv
from plaudit.sources.sinks import read_csv, write_partitioned_by_rating, write_single_csv
from plaudit.sources.tables import read_table


def test_key_counts_round_trip_and_refuse_overwrite(spark, scratch_dir):
    counts = spark.createDataFrame(
        [(5, "great", 9), (1, "awful", 3), (5, "&#34", 2)], "star_rating INT, word STRING, word_count BIGINT"
    )
    path = os.path.join(scratch_dir, "counts")
    write_key_counts(counts.repartition(2), path)
    lines = [l for f in sorted(glob.glob(f"{path}/part-*")) for l in open(f).read().splitlines()]
    assert "5great\t9" in lines
    for f in glob.glob(f"{path}/part-*"):
        keys = [l.split("\t")[0] for l in open(f).read().splitlines()]
        assert keys == sorted(keys)
    back = split_rating_keys(scan_key_counts(spark, path))
    assert normalize(back.collect()) == normalize(counts.collect())
    with pytest.raises(AnalysisException):
        write_key_counts(counts, path)


def test_partitioned_by_rating_round_trip(spark, scratch_dir):
    reviews = read_table(spark, data_dir("odd"), "product_reviews")
    path = os.path.join(scratch_dir, "by_rating")
    write_partitioned_by_rating(reviews, path)
    folders = {os.path.basename(p) for p in glob.glob(f"{path}/star_rating=*")}
    assert "star_rating=__HIVE_DEFAULT_PARTITION__" in folders
    back = spark.read.parquet(path).select(*reviews.columns)
    back = back.withColumn("star_rating", F.col("star_rating").cast("int"))
    assert normalize(back.collect()) == normalize(reviews.collect())
    only_five = spark.read.parquet(path).where(F.col("star_rating") == 5)
    assert "PartitionFilters: [isnotnull(star_rating" in only_five._jdf.queryExecution().toString()
    assert only_five.count() == reviews.where("star_rating = 5").count()


def test_single_csv_is_one_sorted_file_that_reads_back(spark, scratch_dir):
    # Invented titles with quotes, commas and edge spaces.
    rows = [
        ('Say "Hi", Robot ', 4.5, 12, "gears", 3),
        (' "Unclosed', 4.5, 20, "alpha", 2),
        ("Plain", 5.0, 10, "zebra", 1),
        ("Plain", 5.0, 10, "apple", 1),
        ("Top\rline", 5.0, 30, "first", 1),
        ("", 4.0, 10, "empty", 1),
        (None, None, 10, "absent", 1),
    ]
    schema = "product_title STRING, avg_rating DOUBLE, review_count BIGINT, word STRING, word_count BIGINT"
    df = spark.createDataFrame(rows, schema).repartition(3)
    path = os.path.join(scratch_dir, "report")
    order = [F.desc("avg_rating"), F.desc("review_count"), F.asc("product_title"), F.asc("word")]
    write_single_csv(df, path, order)
    assert len(glob.glob(f"{path}/part-*")) == 1
    back = [tuple(r) for r in read_csv(spark, path, schema).collect()]
    assert back == [
        ("Top\rline", 5.0, 30, "first", 1),
        ("Plain", 5.0, 10, "apple", 1),
        ("Plain", 5.0, 10, "zebra", 1),
        (' "Unclosed', 4.5, 20, "alpha", 2),
        ('Say "Hi", Robot ', 4.5, 12, "gears", 3),
        ("", 4.0, 10, "empty", 1),
        (None, None, 10, "absent", 1),
    ]


def test_scan_reviews_tsv_reads_raw_files(spark, scratch_dir):
    # Invented review lines, one with an unclosed quote and one repeated header.
    good = "\t".join(["US", "1", "R1", "P1", "2", '"Open title', "Toys", "5", "0", "1", "N", "Y", "h", "b", "2015-01-02"])
    short = "\t".join(["US", "2", "R2", "P2", "3", "T", "Toys", "x", "0", "0"])
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.tsv"), "w") as f:
        f.write("\n".join([HEADER_LINE, good, HEADER_LINE, short]) + "\n")
    rows = scan_reviews_tsv(spark, folder).collect()
    assert len(rows) == 2
    first = [r for r in rows if r.review_id == "R1"][0]
    assert first.product_title == '"Open title' and first.review_date.isoformat() == "2015-01-02"
    second = [r for r in rows if r.review_id == "R2"][0]
    assert second.star_rating is None and second.review_body is None


def test_min_max_text_lines(spark, scratch_dir):
    out = os.path.join(scratch_dir, "ranges")
    ranges = numeric.column_min_max_job(spark, data_dir("sf0.001"), out).collect()
    lines = [l for f in glob.glob(f"{out}/part-*") for l in open(f).read().splitlines()]
    assert len(lines) == 2 * len(ranges)
    assert all(len(l.split("\t")) == 2 for l in lines)


def test_ingest_rerun_replaces_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "ingest")
    first = quality.review_tsv_ingest_job(spark, data_dir("odd"), out).count()
    second = quality.review_tsv_ingest_job(spark, data_dir("odd"), out).count()
    assert first == second > 0
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.columns == ["file_name", "line_no", "reason"]
    assert quarantine.count() > 0


def test_latest_by_id_upsert_is_idempotent_and_resumable(spark, scratch_dir):
    lines = read_table(spark, data_dir("sf0.1"), "review_tsv_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    assert len(files) >= 2
    table_dir = os.path.join(scratch_dir, "latest")
    quality.upsert_review_lines(lines.where(F.col("file_name") == files[0]), table_dir)
    quality.upsert_review_lines(lines, table_dir)
    stored = normalize(quality.latest_reviews(spark, table_dir).collect())
    grown = lines.where(F.col("file_name") == files[0]).where("line_no = 2").withColumn("line_no", F.lit(10**6))
    other = os.path.join(scratch_dir, "grown")
    first = lines.where((F.col("file_name") == files[0]) & (F.col("line_no") < 50))
    quality.upsert_review_lines(first, other)
    renamed = grown.withColumn("line", F.regexp_replace("line", r"\tR[A-Z0-9]{13}\t", "\tRNEW\t"))
    after = quality.upsert_review_lines(first.union(renamed), other)
    assert after.where("review_id = 'RNEW'").count() == 1
    quality.upsert_review_lines(lines, table_dir)
    again = quality.latest_reviews(spark, table_dir)
    assert normalize(again.collect()) == stored
    expected = Q.latest_by_review_id(parse_review_lines(lines)).select(*quality.LATEST_COLUMNS)
    assert normalize(again.select(*quality.LATEST_COLUMNS).collect()) == normalize(expected.collect())


def test_text_line_helpers(spark, scratch_dir):
    from plaudit.functions.parse import cast_columns
    from plaudit.functions.text import key_rating, key_word, rating_word_key
    from plaudit.sources.review_tsv import drop_header_lines, parse_tsv_fields, scan_text_lines

    # Invented lines: a header repeated mid-file, a short line and a bad rating.
    folder = os.path.join(scratch_dir, "lines")
    os.makedirs(folder)
    body = ["\t".join(["US", "1", "R1", "P1", "2", "Lamp", "Home", "4"]), "\t".join(["US", "2", "R2"]), "\t".join(["US", "3", "R3", "P3", "4", "Fan", "Home", "x"])]
    with open(os.path.join(folder, "f.tsv"), "w") as f:
        f.write("\n".join([HEADER_LINE, body[0], HEADER_LINE, body[1], body[2]]) + "\n")
    lines = scan_text_lines(spark, folder)
    assert lines.count() == 5 and lines.first().file_name.endswith("f.tsv")
    kept = drop_header_lines(lines)
    assert kept.count() == 3
    fields = parse_tsv_fields(kept, {"review_id": 2, "product_title": 5, "star_rating": 7})
    typed = cast_columns(fields, {"star_rating": "int"})
    got = sorted((r.review_id, r.product_title, r.star_rating) for r in typed.collect())
    assert got == [("R1", "Lamp", 4), ("R2", None, None), ("R3", "Fan", None)]
    keys = spark.createDataFrame([(5, "great")], "star_rating INT, word STRING").select(
        rating_word_key("star_rating", "word").alias("k")
    )
    row = keys.select("k", key_rating("k").alias("r"), key_word("k").alias("w")).first()
    assert (row.k, row.r, row.w) == ("5great", "5", "great")
