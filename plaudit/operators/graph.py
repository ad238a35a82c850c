"""Graph analytics over the reviewer-product graph, without building pair lists.

Both algorithms work on the bipartite edge list ``(customer_id, product_id)``
(distinct pairs), whose size is bounded by the number of reviews.  Neither
ever forms the product-product pairs a customer links: a reviewer of many
products would make that quadratic.

* Connected components: minimum-label propagation across the two node sets,
  repeated until no label changes.
* Weighted PageRank on the product graph whose edge weights count shared
  reviewers: each step of the solution is factored through the reviewers
  (a join, a window and an aggregation over the edge list).

Each round's per-node vector is written to the shared folder, so the plan's
lineage stays one round long and a lost executor repeats at most the current
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plaudit.sources.storage import store_rows


def review_edges(reviews: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, product_id)`` pairs of the review table."""
    return reviews.select("customer_id", "product_id").where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    ).distinct()


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``right`` node with the smallest ``right`` id of its component.

    Labels start as each node's own id and spread right -> left -> right by
    ``min`` until a full round changes nothing.  Returns ``(right, component_id)``
    and the final left labels as ``(left, component_id)``.
    """
    # Stored tables keep no partitioning, so Spark can split a hot node's edges.
    edges = store_rows(edges, "edges")
    labels = edges.select(right).distinct().withColumn("component_id", F.col(right))
    labels = store_rows(labels, "labels")
    while True:
        left_labels = store_rows(
            edges.join(labels, right).groupBy(left).agg(F.min("component_id").alias("component_id")),
            "labels",
        )
        new_labels = (
            edges.join(left_labels, left)
            .groupBy(right)
            .agg(F.min("component_id").alias("component_id"))
        )
        new_labels = store_rows(new_labels, "labels")
        changed = (
            new_labels.alias("n")
            .join(labels.alias("o"), right)
            .where(F.col("n.component_id") != F.col("o.component_id"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            return labels, left_labels


def customer_product_components(reviews: DataFrame) -> DataFrame:
    """Per product id: its component's smallest product id and component sizes."""
    edges = review_edges(reviews)
    product_labels, customer_labels = bipartite_components(edges, "customer_id", "product_id")
    product_sizes = product_labels.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("component_products")
    )
    customer_sizes = customer_labels.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("component_customers")
    )
    return product_labels.join(product_sizes, "component_id").join(
        customer_sizes, "component_id"
    ).select("product_id", "component_id", "component_products", "component_customers")


def co_review_pagerank(
    reviews: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Weighted PageRank of products linked by shared reviewers.

    The product graph ``W`` counts shared reviewers and has no diagonal.  A
    product's out-weight is ``sum over its reviewers c of (d_c - 1)``, ``d_c``
    being c's product count, so reviewers of a single product link nothing.

    Solved is ``u = 1 + damping * W x`` with ``x = u / out-weight``: products
    without edges have ``u = 1`` and spread their rank evenly, and ranks are
    ``u / sum(u)``.  ``W`` is symmetric, so conjugate gradients apply, which need
    far fewer rounds than repeating the equation.  Each round multiplies ``W`` by a
    direction: a product gets, from each reviewer, the sum over that reviewer's
    other products, so no product pair is ever formed.  Stops when the equation
    would move no ``u`` by more than ``tolerance``, and applies it once more; since
    ``u >= 1``, the remaining relative error per score is about
    ``tolerance * damping / (1 - damping)``.
    """
    edges = store_rows(review_edges(reviews), "edges")
    products = edges.select("product_id").distinct().withColumn("product", F.monotonically_increasing_id())
    products = store_rows(products, "numbered-products")
    several = edges.groupBy("customer_id").agg((F.count("*") - 1).alias("others")).where("others > 0")
    edges = edges.join(several, "customer_id").join(products, "product_id")
    # Stored tables keep no partitioning, so Spark can split a hot node's edges.
    edges = store_rows(edges.select("customer_id", "product", "others"), "linking-edges")
    weights = store_rows(edges.groupBy("product").agg(F.sum("others").cast("double").alias("weight")), "out-weights")
    edges = edges.drop("others")

    count, total = weights.agg(F.count("*"), F.sum("weight")).first()
    # In proportion to the out-weights, u is known to solve the equation but for its constant part.
    start = count / total / (1.0 - damping) if count else 0.0
    rest = 1.0 - (1.0 - damping) * start * F.col("weight")
    state = weights.select("product", "weight", F.lit(start).alias("x"), rest.alias("rest")).withColumn(
        "direction", F.col("rest") / F.col("weight")
    )
    size = F.sum(F.col("rest") * F.col("rest") / F.col("weight"))
    largest = F.max(F.abs("rest"))
    error, moved = state.agg(size, largest).first()
    while moved is not None and moved >= tolerance:
        own = Window.partitionBy("customer_id")
        received = (
            edges.join(state.select("product", "direction"), "product")
            .select("product", (F.sum("direction").over(own) - F.col("direction")).alias("share"))
            .groupBy("product")
            .agg(F.sum("share").alias("received"))
        )
        image = F.col("weight") * F.col("direction") - damping * F.col("received")
        step = store_rows(state.join(received, "product").withColumn("image", image).drop("received"), "rank-step")
        length = error / step.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        state = step.withColumns(
            {"x": F.col("x") + length * F.col("direction"), "rest": F.col("rest") - length * F.col("image")}
        ).drop("image")
        before = error
        error, moved = state.agg(size, largest).first()
        turned = F.col("rest") / F.col("weight") + error / before * F.col("direction")
        state = state.withColumn("direction", turned)

    solved = state.select("product", (F.col("x") * F.col("weight") + F.col("rest")).alias("u"))
    ranks = products.join(solved, "product", "left").select("product_id", F.coalesce("u", F.lit(1.0)).alias("u"))
    ranks = store_rows(ranks, "ranks")
    total = ranks.agg(F.sum("u")).first()[0]
    return ranks.select("product_id", (F.col("u") / F.lit(total)).alias("rank_score"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, directly or not.

    ``links`` has the columns ``a`` and ``b``.  Each round takes the smallest
    label among a node's neighbours and then that label's own label, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = store_rows(both.distinct(), "component-edges")
    labels = store_rows(
        edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")),
        "component-labels",
    )
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        spread = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = store_rows(
            spread.join(jump, "next").select("node", "old", F.least("next", "further").alias("component")),
            "component-labels",
        )
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
