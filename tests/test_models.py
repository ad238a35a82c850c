"""Learned models and near-duplicate grouping, judged on held-out rows or built rows."""

from __future__ import annotations

import bisect
import os
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import data_dir
from plaudit.operators import models as M
from plaudit.operators import near_duplicates
from plaudit.operators.near_duplicates import near_duplicate_groups
from plaudit.sources.storage import store_rows
from plaudit.sources.tables import read_table

FOLDER = "sf0.1"


def reviews(spark):
    return read_table(spark, data_dir(FOLDER), "product_reviews")


def test_rating_classifier_beats_majority_and_is_saved(spark, scratch_dir):
    model_dir = os.path.join(scratch_dir, "model")
    scored = M.rating_classifier(reviews(spark), model_dir).collect()
    train = reviews(spark).where(
        F.col("star_rating").between(1, 5) & F.col("review_body").isNotNull() & ~M.is_test_row()
    )
    majority = train.groupBy("star_rating").count().orderBy(F.desc("count")).first()[0]
    accuracy = sum(r.star_rating == r.predicted_rating for r in scored) / len(scored)
    baseline = sum(r.star_rating == majority for r in scored) / len(scored)
    assert accuracy >= baseline + 0.05
    assert all(1 <= r.predicted_rating <= 5 for r in scored)
    assert PipelineModel.load(model_dir) is not None


def test_same_text_gets_same_rating(spark):
    # Invented reviews: two pairs share headline and body but differ in id and rating.
    rows = [
        ("RA1", 5, "great buy", "works great every day"),
        ("RB1", 1, "great buy", "works great every day"),
        ("RA2", 1, "broke fast", "stopped working after a week"),
        ("RB2", 5, "broke fast", "stopped working after a week"),
    ] + [(f"RT{i}X", 5 if i % 2 else 1, "ok", f"filler text {i}") for i in range(40)]
    df = M.review_text_tokens(
        reviews(spark).sparkSession.createDataFrame(
            rows, "review_id STRING, star_rating INT, review_headline STRING, review_body STRING"
        )
    )
    model = M.train_rating_classifier(df.where(~M.is_test_row()))
    predicted = {r.review_id: r.prediction for r in model.transform(df.where(M.is_test_row())).collect()}
    assert predicted["RA1"] == predicted["RB1"]
    assert predicted["RA2"] == predicted["RB2"]


def test_helpfulness_auc(spark, scratch_dir):
    scored = M.helpfulness_classifier(reviews(spark), os.path.join(scratch_dir, "m")).collect()
    positives = [r.p_helpful for r in scored if r.helpful == 1]
    negatives = sorted(r.p_helpful for r in scored if r.helpful == 0)
    wins = sum(
        bisect.bisect_left(negatives, p) + 0.5 * (bisect.bisect_right(negatives, p) - bisect.bisect_left(negatives, p))
        for p in positives
    )
    assert wins / (len(positives) * len(negatives)) >= 0.60
    assert all(0.0 <= r.p_helpful <= 1.0 for r in scored)


def two_themes(spark):
    """Made-up reviews about two themes that share no words."""
    themes = ["lamp bright bulb light glow switch", "shoe sole lace heel walk comfy"]
    draw = random.Random(3)
    rows = [(f"R{i}", " ".join(draw.choices(themes[i % 2].split(), k=12))) for i in range(120)]
    rows += [("RE", ""), ("RN", None)]
    reviews = spark.createDataFrame(rows, "review_id STRING, review_body STRING").withColumn(
        "review_headline", F.lit(None).cast("string")
    )
    return reviews, spark.createDataFrame([("the",)], "word STRING")


def separates(labels: dict) -> bool:
    groups = [{label for name, label in labels.items() if int(name[1:]) % 2 == side} for side in (0, 1)]
    return len(groups[0]) == len(groups[1]) == 1 and groups[0] != groups[1]


def test_topics_and_clusters_separate_themes(spark):
    reviews, stops = two_themes(spark)
    topics = {r.review_id: r for r in M.topic_model(reviews, stops, k=2, features=256).collect()}
    assert all(abs(sum(r.topic_mixture) - 1.0) < 1e-6 for r in topics.values())
    empty = topics.pop("RE")
    assert empty.top_topic is None and empty.topic_mixture == [0.5, 0.5]
    assert len(topics) == 120 and separates({name: r.top_topic for name, r in topics.items()})
    clusters = {r.review_id: r.cluster for r in M.kmeans_clusters(reviews, k=2).collect()}
    clusters.pop("RE")
    assert separates(clusters)


def test_clustering_reads_large_tables_in_bounded_parts(spark):
    rows = M.spread_rows(spark.range(1000).coalesce(1), 100)
    sizes = [row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 120
    assert M.spread_rows(spark.range(50).coalesce(1), 100).rdd.getNumPartitions() == 1


def test_topics_do_not_depend_on_how_reviews_are_stored(spark):
    reviews, stops = two_themes(spark)
    found = [
        {r.review_id: r.topic_mixture for r in M.topic_model(rows, stops, k=2, features=256).collect()}
        for rows in (reviews.coalesce(1), reviews.repartition(5))
    ]
    assert found[0].keys() == found[1].keys()
    assert all(abs(found[0][name][0] - found[1][name][0]) < 1e-3 for name in found[0])


def test_words_used_alike_have_close_vectors(spark):
    # Made-up sentences in which "tv" and "radio" take the same places.
    draw = random.Random(5)
    rest = [f"w{i}" for i in range(40)]
    rows = [
        (" ".join([*draw.choices(rest, k=4), "watch", draw.choice(["tv", "radio"]), "evening", *draw.choices(rest, k=4)]),)
        for _ in range(400)
    ]
    reviews = spark.createDataFrame([*rows, ("once",)], "review_body STRING")
    found = M.word_embeddings(reviews, spark.createDataFrame([("the",)], "word STRING"), size=64)
    vectors = {r.word: r.vector for r in found.collect()}

    def closeness(a: str, b: str) -> float:
        return sum(x * y for x, y in zip(vectors[a], vectors[b]))

    assert "once" not in vectors and {"tv", "radio", "watch", *rest} <= set(vectors)
    others = sorted(closeness("tv", word) for word in rest)
    assert closeness("tv", "radio") > max(0.6, others[-1])


def test_near_duplicates_found_without_false_groups(spark):
    # Made-up bodies: copies, a one-word edit of a long text, and unrelated short texts.
    base = " ".join(f"word{i}" for i in range(60))
    rows = [("R1", base), ("R2", base), ("R3", base.replace("word30", "changed"))]
    rows += [("S1", "love this game"), ("S2", "broke on day one"), ("S3", "nice"), ("S4", None), ("S5", "   ")]
    rows += [(f"C{i}", f"short body number {i // 2}") for i in range(400)]
    df = spark.createDataFrame(rows, "review_id STRING, review_body STRING").withColumn("product_id", F.lit("P"))
    got = {r.review_id: r for r in near_duplicate_groups(df).collect()}
    assert set(got) == {"R1", "R2", "R3", *(f"C{i}" for i in range(400))}
    assert len({got[name].group_id for name in ("R1", "R2", "R3")}) == 1
    assert all(got[name].group_size == 3 for name in ("R1", "R2", "R3"))
    assert all(got[f"C{i}"].group_id == got[f"C{i + 1}"].group_id for i in range(0, 400, 2))
    assert max(r.group_size for r in got.values()) == 3


def test_near_duplicates_keep_no_band_keys_of_single_bodies(spark, monkeypatch):
    stored = {}

    def recorded(df, name):
        stored[name] = store_rows(df, name)
        return stored[name]

    monkeypatch.setattr(near_duplicates, "store_rows", recorded)
    # Made-up bodies without a word in common.
    rows = [(f"R{i}", "P", " ".join(f"w{i}x{j}" for j in range(8))) for i in range(50)]
    df = spark.createDataFrame(rows, "review_id STRING, product_id STRING, review_body STRING")
    assert near_duplicate_groups(df).count() == 0
    assert stored["band-keys"].count() == 0
