"""Near-duplicate review bodies: MinHash bands, one comparison per band key, components.

Identical bodies are first collapsed to one row per distinct body.  Each distinct
body gets a MinHash signature of its word 3-shingles, cut into bands.  In every
band, a body is compared only with the smallest body that shares its band key,
so no pairs of a large group are formed; comparisons above the threshold are
links, and linked bodies form groups, which are then expanded back to reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import tokenize_on_punctuation
from plaudit.operators.graph import bipartite_components
from plaudit.sources.storage import store_rows

BANDS = 16
ROWS_PER_BAND = 2
SHINGLE_WORDS = 3


def shingle_rows(bodies: DataFrame, key: str = "body_key") -> DataFrame:
    """``(key, shingle)``: every word 3-gram of every body (the single word list if shorter).

    Built from array slices and ``arrays_zip`` (no per-element lambdas), so
    it runs in generated code.
    """
    words = bodies.select(key, tokenize_on_punctuation("review_body").alias("w"))
    n = F.size("w")
    span = F.greatest(n - (SHINGLE_WORDS - 1), F.lit(1))
    parts = [F.slice("w", i + 1, span).alias(f"s{i}") for i in range(SHINGLE_WORDS)]
    grams = words.where(n > 0).select(key, F.explode(F.arrays_zip(*parts)).alias("g"))
    return grams.select(
        key, F.concat_ws(" ", *[F.col(f"g.s{i}") for i in range(SHINGLE_WORDS)]).alias("shingle")
    )


def minhash_signatures(bodies: DataFrame, length: int, key: str = "body_key") -> DataFrame:
    """``(key, sig)``: the smallest of each of ``length`` seeded hashes over a body's shingles.

    Every place of a signature is filled, however short the body.
    """
    hashed = shingle_rows(bodies, key).select(key, F.xxhash64("shingle").alias("h"))
    least = hashed.groupBy(key).agg(*(F.min(F.xxhash64(F.lit(i), "h")).alias(f"m{i}") for i in range(length)))
    return least.select(key, F.array(*(f"m{i}" for i in range(length))).alias("sig"))


def near_duplicate_groups(
    reviews: DataFrame,
    threshold: float = 0.7,
    bands: int = BANDS,
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """Reviews whose bodies nearly match another body (estimated Jaccard >= ``threshold``).

    Returns ``review_id``, ``product_id``, ``group_id`` (the smallest
    SHA-256 of the group's bodies), ``group_size`` (reviews in the group) and ``similarity`` (the
    best estimated Jaccard with another body of the group; 1 for a body that
    occurs in several reviews); only groups of two or more reviews appear.
    """
    length = bands * rows_per_band
    with_key = reviews.where(
        F.col("review_body").isNotNull() & (F.length(F.trim("review_body")) > 0)
    ).select("review_id", "product_id", "review_body", F.sha2("review_body", 256).alias("digest"))
    # Bodies are told apart by the first 60 bits of their digests, which sort like the whole ones.
    with_key = with_key.withColumn("body_key", F.conv(F.substring("digest", 1, 15), 16, 10).cast("long"))
    bodies = with_key.groupBy("body_key").agg(F.first("review_body").alias("review_body"))
    signed = store_rows(minhash_signatures(bodies, length), "signatures")
    band_key = F.array(
        *(F.xxhash64(F.lit(b), F.slice("sig", b * rows_per_band + 1, rows_per_band)) for b in range(bands))
    )
    keyed = signed.select("body_key", F.explode(band_key).alias("band_key"))
    # A band key that only one body has forms no pair.
    smallest = keyed.groupBy("band_key").agg(F.min("body_key").alias("other"), F.max("body_key").alias("last"))
    smallest = store_rows(smallest.where("other < last").drop("last"), "band-keys")
    pairs = keyed.join(smallest, "band_key").where("other <> body_key").select("body_key", "other").distinct()
    agreement = F.size(F.filter(F.arrays_zip("sig", "other_sig"), lambda p: p["sig"] == p["other_sig"])) / length
    links = store_rows(
        pairs.join(signed, "body_key")
        .join(signed.select(F.col("body_key").alias("other"), F.col("sig").alias("other_sig")), "other")
        .select("body_key", "other", agreement.alias("similarity"))
        .where(F.col("similarity") >= threshold),
        "body-links",
    )
    ends = links.select("other", "body_key").union(links.select("other", "other"))
    labels, _ = bipartite_components(ends.distinct(), "other", "body_key")
    best = (
        links.select("body_key", "similarity")
        .union(links.select("other", "similarity"))
        .groupBy("body_key")
        .agg(F.max("similarity").alias("similarity"))
    )
    repeated = store_rows(with_key.groupBy("body_key").agg(F.count("*").alias("copies")), "body-copies")
    members = (
        with_key.select("review_id", "product_id", "digest", "body_key")
        .join(repeated, "body_key")
        .join(labels, "body_key", "left")
        .join(best, "body_key", "left")
        .where((F.col("copies") > 1) | F.col("component_id").isNotNull())
        .select(
            "review_id",
            "product_id",
            "digest",
            F.coalesce("component_id", "body_key").alias("group"),
            F.when(F.col("copies") > 1, 1.0).otherwise(F.col("similarity")).alias("similarity"),
        )
    )
    members = store_rows(members, "group-members")
    sizes = members.groupBy("group").agg(F.count("*").alias("group_size"), F.min("digest").alias("group_id"))
    return members.join(sizes, "group").select(
        "review_id", "product_id", "group_id", "group_size", "similarity"
    )
