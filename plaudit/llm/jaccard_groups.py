"""Exact groups of documents linked by the Jaccard similarity of their word shingles.

Every set of shingles is cut into parts by the shingles' hashes.  Two similar sets
differ in so few shingles that some parts are the same in both, so documents that
share a part are candidates.  A part holds several shingles: texts that only have
a passage or some common phrases in common rarely meet, however many there are.

Only the links that matter are looked at.  Documents with equal sets are one
from the start.  The others are first compared with one pivot per part; then only
documents that are still in different groups are compared with each other.
Parities of the hashed shingles, which bound the difference of two sets from
below, rule out most pairs before they are formed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plaudit.llm.shingles import mixed, shingle_sets
from plaudit.llm.vocabulary import bound_batches, free_worker
from plaudit.operators.graph import connected_components
from plaudit.operators.joins import broadcast_if_small
from plaudit.sources.storage import release_shuffles, store_rows

#: 64-bit words of the parities that travel with every shared part, and of the
#: finer ones that candidates are checked with before their sets are compared.
PARITY_WORDS, FINE_WORDS = 16, 64


def _size_classes(n: int, percent: int) -> Iterator[int]:
    """The largest sizes of the classes in which a set of ``n`` shingles meets similar ones.

    A pair is compared in the class of its smaller set.
    """
    low = 1
    while low <= n:
        high = low + low // 2
        if 100 * high >= percent * n:
            yield high
        low = high + 1


def index_entries(own: np.ndarray, percent: int) -> np.ndarray:
    """The entries of one set of shingles; two similar sets have one in common.

    In a class of sizes up to ``high``, similar sets differ in at most ``differ``
    shingles, and so in as many parts.  There are ``spare`` + 1 more parts than that,
    so that each set can leave out its ``spare`` smallest ones, which say least.
    """
    entries = []
    for high in _size_classes(len(own), percent):
        differ = (100 - percent) * high // percent
        spare = differ // 2
        count = differ + spare + 1
        places = ((own >> np.uint64(8)) % np.uint64(count)).astype(np.int64)
        order = np.argsort(places, kind="stable")
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(own[order]), dtype=np.uint64)])
        sizes = np.bincount(places, minlength=count)
        ends = np.cumsum(sizes)
        parts = mixed((sums[ends] - sums[ends - sizes]) ^ mixed(np.arange(count, dtype=np.uint64) + np.uint64(high << 32)))
        entries.append(parts[np.lexsort((parts, -sizes))[: differ + 1]])
    return np.concatenate(entries)


def _parities(own: np.ndarray, words: int) -> np.ndarray:
    """Whether an odd number of shingles fall into each of 64 * ``words`` hashed places."""
    places = (own >> np.uint64(20)) % np.uint64(64 * words)
    odd = np.bincount(places.astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Necessary conditions for a link, from set sizes and parities alone."""
    large, small = F.greatest(f"{a}.n", f"{b}.n"), F.least(f"{a}.n", f"{b}.n")
    differ = sum(F.bit_count(F.col(f"{a}.p{i}").bitwiseXOR(F.col(f"{b}.p{i}"))) for i in range(PARITY_WORDS))
    return (percent * large <= 100 * small) & ((100 + percent) * differ <= (100 - percent) * (large + small))


def _narrowed(pairs: DataFrame, originals: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that may still link by their finer parities."""
    left, right = (originals.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("fine").alias(f"fine_{c}")) for c in "ab")
    differ = F.aggregate(
        F.zip_with("fine_a", "fine_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    may_link = (100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.join(left, "a").join(right, "b").where(may_link).select("a", "b")


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets of shingles are similar enough."""

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([own.view(np.int64) for own in shingle_sets(texts, size)], dtype=object)

    asked = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = docs.join(broadcast_if_small(store_rows(asked, "asked-documents")), "id", "left_semi")
    sets = store_rows(texts.select("id", shingles("text").alias("set")), "shingle-sets")
    joined = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("set").alias("right")), "b")
        .withColumn("shared", F.size(F.array_intersect("left", "right")))
    )
    union = F.size("left") + F.size("right") - F.col("shared")
    return joined.where(100 * F.col("shared") >= percent * union).select("a", "b").distinct()


def similar_groups(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    Two documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; links of links count.  A text with
    fewer words is one shingle; one without words, or null, has none and links
    with nothing.  Each repeated row gets its own result row, rows that share an
    id count as one document, an empty table gives an empty result, and columns
    other than the two named are ignored.  Shingles are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    release_shuffles(spark)
    bound_batches(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    print_of_text = F.xxhash64("text").alias("print")
    parities = [f"p{i}" for i in range(PARITY_WORDS)]

    @F.pandas_udf("n long, digest binary")
    def outlined(texts: pd.Series) -> pd.DataFrame:
        free_worker()
        rows = [(len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest()) for own in shingle_sets(texts, size)]
        return pd.DataFrame(rows, columns=["n", "digest"])

    @F.pandas_udf("n long, entries array<long>, fine array<long>, " + ", ".join(f"{p} long" for p in parities))
    def described(texts: pd.Series) -> pd.DataFrame:
        free_worker()
        rows = []
        for own in shingle_sets(texts, size):
            entries = index_entries(own, percent) if len(own) > 1 else own[:0]
            found = len(own), entries.view(np.int64), _parities(own, FINE_WORDS)
            rows.append((*found, *_parities(own, PARITY_WORDS).tolist()))
        return pd.DataFrame(rows, columns=["n", "entries", "fine", *parities])

    sets = store_rows(docs.select("id", print_of_text, outlined("text").alias("d")).select("id", "print", "d.*"), "set-digests")
    copies = sets.where("n > 0").groupBy("digest").agg(F.min("id").alias("original"), F.min_by("print", "id").alias("print"))
    copies = store_rows(copies, "set-originals")
    # Entries take as much space as the texts, so only originals get any, and they are stored once.
    chosen = copies.groupBy(F.col("original").alias("id")).agg(F.min("print").alias("print"))
    texts = docs.select("*", print_of_text).join(chosen, ["id", "print"]).dropDuplicates(["id", "print"])
    originals = store_rows(texts.select("id", described("text").alias("d")).select("id", "d.*"), "original-sets")
    copies = copies.drop("print")
    release_shuffles(spark)
    facts = originals.select("id", F.struct("n", *parities).alias("facts"))
    bucket = Window.partitionBy("entry")
    # Most entries belong to one document, so facts join those that are left.
    met = (
        originals.select(F.explode("entries").alias("entry"), "id")
        .withColumn("members", F.count("*").over(bucket))
        .where("members > 1")
    )
    met = store_rows(met, "met-entries")
    # A text that many others were made from shares most, and is the best pivot.
    known = facts.join(met.groupBy("id").agg((-F.sum("members")).alias("order")), "id")
    shared = store_rows(met.drop("members").join(store_rows(known, "met-sets"), "id"), "shared-entries")
    release_shuffles(spark)
    to_pivot = (
        shared.withColumn("pivot", F.min(F.struct("order", "id", "facts")).over(bucket))
        .where((F.col("id") != F.col("pivot.id")) & _may_link("pivot.facts", "facts", percent))
        .select(F.col("pivot.id").alias("a"), F.col("id").alias("b"))
        .distinct()
    )
    links = store_rows(_verified(store_rows(_narrowed(to_pivot, originals, percent), "pivot-pairs"), docs, size, percent), "pivot-links")
    release_shuffles(spark)
    grouped = connected_components(links)
    placed = shared.join(grouped, shared.id == grouped.node, "left").select(
        "entry", "id", "facts", F.coalesce("component", "id").alias("component")
    )
    apart = store_rows(
        placed.withColumn("low", F.min("component").over(bucket))
        .withColumn("high", F.max("component").over(bucket))
        .where("low < high")
        .drop("low", "high"),
        "open-entries",
    )
    left, right = (apart.select("entry", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "facts"))) for side in "xy")
    across = (
        left.join(
            right,
            (left.entry == right.entry)
            & (F.col("component_x") < F.col("component_y"))
            & _may_link("facts_x", "facts_y", percent),
        )
        .select(F.col("id_x").alias("a"), F.col("id_y").alias("b"))
        .distinct()
    )
    more = _verified(store_rows(_narrowed(across, originals, percent), "open-pairs"), docs, size, percent)
    final = connected_components(links.union(more))
    return (
        sets.select("id", "n", "digest")
        .join(copies, "digest", "left")
        .join(final, F.col("original") == final.node, "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "original", "id").alias("component_id"),
        )
    )
