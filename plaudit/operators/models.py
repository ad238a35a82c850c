"""Learned models over review text, built from Spark ML stages.

Features are hashed term frequencies (no vocabulary to collect) weighted by
inverse document frequency; every estimator here trains with distributed
passes over the training rows, and scoring is a per-row transform.  Test rows
are chosen by a stable rule (review ids ending in a digit), so the same
review always lands on the same side and repeated rows stay together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    Normalizer,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import rating_words, tokenize_on_punctuation
from plaudit.sources.storage import store_rows

TEXT_FEATURES = 1 << 16
# Training rows are read by several fitting passes (IDF, indexers, the
# optimizer); they are kept in memory, spilling to disk, for the fit only.
TRAINING_LEVEL = StorageLevel.MEMORY_AND_DISK
HELPFULNESS_TEXT_FEATURES = 1 << 13
CLUSTER_FEATURES = 1 << 14
#: Reviews whose vectors one task reads in every step of clustering.  Stored as words they
#: take a tenth of the space, so partitions made by the size of files would be too large.
CLUSTER_TASK_ROWS = 100_000
TOPIC_FEATURES = 1 << 15
#: Passes over all reviews that learn topics, and steps that settle one text's topics in each.
TOPIC_ROUNDS, TEXT_STEPS = 20, 8
#: Texts whose topics are worked out at once.
PART_TEXTS = 500


def is_test_row() -> F.Column:
    """Held-out rows: review ids ending in a digit."""
    return F.col("review_id").rlike("[0-9]$")


def review_text_tokens(reviews: DataFrame) -> DataFrame:
    """Add ``tokens``: lower-cased headline and body words (punctuation split)."""
    text = F.concat_ws(" ", F.coalesce("review_headline", F.lit("")), F.coalesce("review_body", F.lit("")))
    return reviews.withColumn("tokens", tokenize_on_punctuation(text))


def _text_stages(features: int = TEXT_FEATURES):
    return [
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
    ]


def train_rating_classifier(train: DataFrame) -> PipelineModel:
    """Multinomial logistic regression from headline and body text to the rating."""
    stages = _text_stages() + [
        LogisticRegression(
            featuresCol="tfidf", labelCol="label", maxIter=30, regParam=0.01,
            elasticNetParam=0.0, family="multinomial",
        )
    ]
    labelled = train.withColumn("label", (F.col("star_rating") - 1).cast("double"))
    return Pipeline(stages=stages).fit(labelled)


def rating_classifier(reviews: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Train on rows whose review id does not end in a digit; score the others.

    Returns ``review_id``, ``star_rating`` and ``predicted_rating`` (1-5) for
    every labelled test row; the model is saved to ``model_dir`` when given.
    """
    labelled = review_text_tokens(
        reviews.where(F.col("star_rating").between(1, 5) & F.col("review_body").isNotNull())
    )
    train = labelled.where(~is_test_row()).persist(TRAINING_LEVEL)
    model = train_rating_classifier(train)
    train.unpersist()
    if model_dir:
        model.write().overwrite().save(model_dir)
    scored = model.transform(labelled.where(is_test_row()))
    return scored.select(
        "review_id", "star_rating", (F.col("prediction") + 1).cast("int").alias("predicted_rating")
    )


def helpfulness_features(reviews: DataFrame) -> DataFrame:
    """Add text tokens and numeric features; vote columns are never used."""
    body = F.coalesce("review_body", F.lit(""))
    return review_text_tokens(reviews).withColumns(
        {
            "log_body_chars": F.log1p(F.length(body).cast("double")),
            "log_body_words": F.log1p(F.size(F.col("tokens")).cast("double")),
            "rating_feature": F.coalesce(F.col("star_rating"), F.lit(0)).cast("double"),
            "vine_feature": (F.col("vine") == "Y").cast("double"),
            "category": F.coalesce("product_category", F.lit("unknown")),
        }
    ).fillna({"vine_feature": 0.0})


def train_helpfulness_classifier(train: DataFrame) -> PipelineModel:
    """Logistic regression on text, length, rating, category and vine flag."""
    stages = _text_stages(HELPFULNESS_TEXT_FEATURES) + [
        StringIndexer(inputCol="category", outputCol="category_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="category_index", outputCol="category_vector", handleInvalid="keep"),
        StringIndexer(inputCol="rating_text", outputCol="rating_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="rating_index", outputCol="rating_vector", handleInvalid="keep"),
        VectorAssembler(
            inputCols=[
                "tfidf", "log_body_chars", "log_body_words", "rating_feature",
                "rating_vector", "vine_feature", "category_vector",
            ],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train)


def helpfulness_classifier(reviews: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Probability that a review with at least 3 votes is found helpful.

    Label: helpful votes / total votes >= 0.5.  Returns ``review_id``,
    ``helpful`` and ``p_helpful`` for every labelled test row.
    """
    labelled = helpfulness_features(
        reviews.where((F.col("total_votes") >= 3) & F.col("helpful_votes").isNotNull())
    ).withColumns(
        {
            "helpful": (F.col("helpful_votes") / F.col("total_votes") >= 0.5).cast("int"),
            "rating_text": F.coalesce(F.col("star_rating").cast("string"), F.lit("none")),
        }
    ).withColumn("label", F.col("helpful").cast("double"))
    train = labelled.where(~is_test_row()).persist(TRAINING_LEVEL)
    model = train_helpfulness_classifier(train)
    train.unpersist()
    if model_dir:
        model.write().overwrite().save(model_dir)
    scored = model.transform(labelled.where(is_test_row()))
    return scored.select(
        "review_id", "helpful", vector_to_array("probability")[1].alias("p_helpful")
    )


def body_words_without_stops(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``words``: the body's words that are not in the ``stop_words`` table.

    A stop-word list is kept by hand and small, so it travels inside the plan.
    """
    stops = [row.word for row in stop_words.select("word").distinct().collect() if row.word]
    return reviews.withColumn("words", F.filter(rating_words("review_body"), lambda w: ~w.isin(stops)))


def _parts(texts: pd.Series) -> Iterator[pd.Series]:
    """``texts`` in parts whose numbers fit the processor's cache."""
    return (texts[at : at + PART_TEXTS] for at in range(0, len(texts), PART_TEXTS))


def _topic_shares(texts: pd.Series, topics: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all ``texts``, each word's shares of the topics, and each text's words by topic.

    A word's shares depend on how often a topic uses it and on how much of the text the topic
    has, so both are found in turn.  ``topics`` holds the chance of every hashed word by topic.
    """
    sizes = texts.str.len().to_numpy(dtype=np.int64)
    words = np.concatenate([np.zeros(0, dtype=np.int64), *texts])
    counts = np.zeros((len(topics), len(texts)), dtype=np.float32)
    filled = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[filled]
    chances = topics[:, words]
    shares = chances / chances.sum(axis=0)
    for _ in range(TEXT_STEPS):
        if len(words):
            counts[:, filled] = np.add.reduceat(shares, starts, axis=1)
        shares = chances * np.repeat(counts + np.float32(1 / len(topics)), sizes, axis=1)
        shares /= shares.sum(axis=0)
    return words, shares, counts


def _learned_topics(texts: DataFrame, k: int, features: int, rounds: int, seed: int) -> np.ndarray:
    """The chance of every hashed word by topic, learned from all ``texts`` in every round.

    Tasks add up their own texts' words by topic; the driver gets the sums, whose size is fixed.
    """
    names = [f"topic_{i}" for i in range(k)]
    counts = np.random.default_rng(seed).exponential(size=(k, features))
    for _ in range(rounds):
        smoothed = counts + 1 / k
        known = texts.sparkSession.sparkContext.broadcast(
            (smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)
        )

        def words_by_topic(batches: Iterator[pd.DataFrame], known=known) -> Iterator[pd.DataFrame]:
            total = np.zeros((k, features))
            for part in (part for batch in batches for part in _parts(batch["words"])):
                words, shares, _ = _topic_shares(part, known.value)
                for own, share in zip(total, shares):
                    own += np.bincount(words, weights=share, minlength=features)
            used = np.flatnonzero(total.any(axis=0))
            yield pd.DataFrame({"word": used, **dict(zip(names, total[:, used]))})

        added = texts.select("words").mapInPandas(words_by_topic, "word int, " + ", ".join(f"{n} double" for n in names))
        sums = added.groupBy("word").agg(*(F.sum(name).alias(name) for name in names)).toPandas()
        counts = np.zeros((k, features))
        counts[:, sums["word"]] = sums[names].to_numpy().T
        known.unpersist()
    smoothed = counts + 1 / k
    return (smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)


def topic_model(
    reviews: DataFrame, stop_words: DataFrame, k: int = 10, features: int = TOPIC_FEATURES, seed: int = 7
) -> DataFrame:
    """Latent topics of review bodies (latent Dirichlet allocation); each review's topic mixture.

    Words are hashed, so none is left out, and every round learns from all
    reviews.  Returns ``review_id``, ``top_topic`` and ``topic_mixture`` (k weights
    summing to 1); a review without words has an even mixture and no top topic.
    """
    rows = body_words_without_stops(reviews.where(F.col("review_body").isNotNull()), stop_words)
    hashed = F.transform("words", lambda word: F.pmod(F.xxhash64(word), F.lit(features)).cast("int"))
    rows = store_rows(rows.select("review_id", hashed.alias("words")), "topic-words")
    topics = rows.sparkSession.sparkContext.broadcast(_learned_topics(rows, k, features, TOPIC_ROUNDS, seed))

    @F.pandas_udf("array<double>")
    def mixture(texts: pd.Series) -> pd.Series:
        counts = [np.zeros((k, 0)), *(_topic_shares(part, topics.value)[2] for part in _parts(texts))]
        weights = np.concatenate(counts, axis=1).T + 1 / k
        return pd.Series(list(weights / weights.sum(axis=1, keepdims=True)), dtype=object)

    top = F.array_position("topic_mixture", F.array_max("topic_mixture")).cast("int")
    return rows.withColumn("topic_mixture", mixture("words")).select(
        "review_id", F.when(F.size("words") > 0, top).alias("top_topic"), "topic_mixture"
    )


def word_embeddings(
    reviews: DataFrame, stop_words: DataFrame, size: int = 128, min_count: int = 5, window: int = 2
) -> DataFrame:
    """A vector per word with at least ``min_count`` uses; ``word``, ``vector`` of length 1.

    A word is described by its neighbours: those up to ``window`` places away are
    hashed into ``size`` buckets and counted, and each count is weighted by how
    far it exceeds what the bucket's overall share would give (positive pointwise
    mutual information).  Words used alike have alike neighbours and so alike
    vectors.  All of it is counting, with no vocabulary or model on the driver.
    """
    rows = body_words_without_stops(reviews.where(F.col("review_body").isNotNull()), stop_words)
    placed = rows.select("words", F.posexplode("words").alias("at", "word"))
    near = F.concat(
        F.slice("words", F.greatest(F.col("at") + 1 - window, F.lit(1)), F.least("at", F.lit(window))),
        F.slice("words", F.col("at") + 2, F.lit(window)),
    )
    bucket = F.pmod(F.xxhash64("neighbour"), F.lit(size)).cast("int").alias("bucket")
    pairs = placed.select("word", F.explode_outer(near).alias("neighbour")).select("word", bucket)
    counts = store_rows(pairs.groupBy("word", "bucket").agg(F.count("*").alias("n")), "word-neighbours")
    uses = placed.groupBy("word").agg(F.count("*").alias("uses")).where(F.col("uses") >= min_count)
    buckets = {row.bucket: row.n for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    total = sum(buckets.values()) or 1
    shares = F.array(*(F.lit(max(1, buckets.get(i, 0)) / total) for i in range(size)))
    by_word = counts.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("near"), F.sum("n").alias("all")
    )
    excess = F.transform(
        shares,
        lambda share, i: F.greatest(F.lit(0.0), F.log(F.coalesce(F.try_element_at("near", i), F.lit(0)) / F.col("all") / share + 1e-9)),
    )
    weighted = by_word.join(uses, "word").select("word", excess.alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return weighted.select("word", F.transform("vector", lambda x: x / F.greatest(norm, F.lit(1e-12))).alias("vector"))


def spread_rows(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` in enough partitions that none holds many more than ``most``."""
    needed = -(-rows.count() // most)
    return rows.repartition(needed) if needed > rows.rdd.getNumPartitions() else rows


def kmeans_clusters(reviews: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster reviews by normalized TF-IDF of their words; ``review_id``, ``cluster``."""
    rows = review_text_tokens(reviews.where(F.col("review_body").isNotNull()))
    rows = store_rows(rows.select("review_id", "tokens"), "cluster-tokens")
    stages = _text_stages(CLUSTER_FEATURES) + [
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(k=k, seed=seed, maxIter=20, featuresCol="features", predictionCol="cluster"),
    ]
    model = Pipeline(stages=stages).fit(spread_rows(rows, CLUSTER_TASK_ROWS))
    return model.transform(rows).select("review_id", F.col("cluster").cast("int").alias("cluster"))
