"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

All rows are stored as Parquet blocks along a Hilbert curve, so that a block
holds vectors of similar directions.  Its zone map is the least and greatest value
of each dimension.  Interval arithmetic on zone maps bounds what an anchor can
score in a block, which tells the blocks that the anchor's windows of scores
must read.  A first reading of the most promising blocks raises the lower ends of
the windows, so that the second one, which is complete, can leave out more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plaudit.llm.hilbert import places_of_directions
from plaudit.llm.top_inner_products import exact_products, integer_vectors
from plaudit.llm.vocabulary import free_worker
from plaudit.sources.storage import store_rows

#: Rows of a block, anchors compared with a block at once, and zone maps looked at together.
BLOCK_ROWS, GROUP_ANCHORS, ZONES = 2048, 2048, 1024
#: Groups whose best rows a task keeps in memory.
GROUPS_HELD = 32

NONE, LARGEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

_PACKED = "{0}_width int, {0}_kind string, {0}_vectors binary, {0}_ids binary, {0}_labels binary"


def _packed(part: pd.DataFrame, vectors: np.ndarray) -> tuple:
    """The values of ``_PACKED``; components take the smallest type that holds them."""
    largest = np.abs(vectors).max()
    kind = next((k for k in ("int16", "int32") if largest <= np.iinfo(k).max), "float64")
    ids, labels = (part[c].to_numpy(np.int64).tobytes() for c in ("id", "label"))
    return vectors.shape[1], kind, vectors.astype(kind).tobytes(), ids, labels


def _unpacked(row, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a packed row."""
    width, kind, vectors, ids, labels = (getattr(row, f"{name}_{c}") for c in ("width", "kind", "vectors", "ids", "labels"))
    matrix = np.frombuffer(vectors, kind).astype(float).reshape(-1, width)
    return np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64), matrix


def _chunks(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """At most ``rows`` neighbouring rows at a time, sorted by id, and their vectors of one width."""

    def parts(held: list[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        for _, own in pd.concat(held).groupby("width"):
            for start in range(0, len(own), rows):
                part = own.iloc[start : start + rows].sort_values("id", kind="stable")
                yield part, np.stack(part["vector"].to_numpy())

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield from parts(held)
            held = []
    if held:
        yield from parts(held)


def _along_curve(rows: DataFrame) -> DataFrame:
    """Rows in the order of the curve; many equal vectors may fill several partitions."""

    @F.pandas_udf("long")
    def place(vectors: pd.Series) -> pd.Series:
        widths = vectors.map(len).to_numpy()
        found = np.zeros(len(vectors), dtype=np.int64)
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            found[own] = places_of_directions(np.stack(vectors.to_numpy()[own]))
        return pd.Series(found)

    order = ["width", "place", "spread"]
    placed = rows.withColumns({"width": F.size("vector"), "place": place("vector"), "spread": F.xxhash64("id")})
    return placed.repartitionByRange(*order).sortWithinPartitions(*order)


def candidate_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (``id, label, vector``) as stored blocks with zone maps ``low`` and ``high``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        for part, vectors in _chunks(batches, BLOCK_ROWS):
            held = np.unique(part["label"].to_numpy(np.int64)).tobytes()
            zone = vectors.min(axis=0).tobytes(), vectors.max(axis=0).tobytes()
            yield pd.DataFrame([(*_packed(part, vectors), held, *zone)])

    schema = f"{_PACKED.format('row')}, held_labels binary, low binary, high binary"
    blocks = _along_curve(rows).mapInPandas(pack, schema)
    return store_rows(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def _groups(questions: DataFrame) -> DataFrame:
    """Anchors packed in stored groups, with the ends of their windows."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        for part, vectors in _chunks(batches, GROUP_ANCHORS):
            ends = (np.stack(part[end].to_numpy()).astype(np.int64).tobytes() for end in ("lows", "highs"))
            yield pd.DataFrame([(*_packed(part, vectors), *ends)])

    schema = f"{_PACKED.format('anchor')}, lows binary, highs binary"
    groups = _along_curve(questions).mapInPandas(pack, schema)
    return store_rows(groups.withColumn("group", F.monotonically_increasing_id()), "anchor-groups")


def _windows(row, anchors: int) -> tuple[np.ndarray, np.ndarray]:
    """The ends of a group's windows, one row per anchor."""
    return tuple(np.frombuffer(ends, np.int64).reshape(anchors, -1) for ends in (row.lows, row.highs))


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have in each zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T
    largest = np.abs(anchors).max() * max(np.abs(low).max(), np.abs(high).max())
    if largest * anchors.shape[1] >= 2**53:  # rounded bounds would not be safe
        return np.full_like(least, -np.inf), np.full_like(most, np.inf)
    return least, most


def _requests(groups: DataFrame, blocks: DataFrame, same_label: bool, first: bool) -> DataFrame:
    """``group, block, members``: which anchors of each group must read a block.

    The ``first`` time, each anchor reads only the block with the greatest bound
    among those whose zone maps are looked at together.
    """

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            zones = [zone for zone in row.zones if zone["width"] == row.anchor_width]
            if not zones:
                continue
            _, labels, anchors = _unpacked(row, "anchor")
            least, most = score_bounds(anchors, *(np.stack([np.frombuffer(z[end]) for z in zones]) for end in ("low", "high")))
            reached = np.zeros(most.shape, dtype=bool)
            for start, end in zip(*(ends.T[:, :, None] for ends in _windows(row, len(labels)))):
                reached |= (start <= end) & (most >= start) & (least <= end)
            for i, zone in enumerate(zones):
                held = np.frombuffer(zone["held_labels"], np.int64)
                reached[:, i] &= np.isin(labels, held) if same_label else (len(held) > 1) | (labels != held[0])
            if first:
                best = np.where(reached, most, -np.inf).argmax(axis=1)
                reached &= best[:, None] == np.arange(len(zones))
            members = (np.flatnonzero(column).astype(np.int32) for column in reached.T)
            found = [(row.group, z["block"], own.tobytes()) for z, own in zip(zones, members) if len(own)]
            yield pd.DataFrame(found, columns=["group", "block", "members"])

    packs = -(-blocks.count() // ZONES) or 1
    zone = F.struct("block", F.col("row_width").alias("width"), "held_labels", "low", "high")
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(packs)).alias("pack")).agg(F.collect_list(zone).alias("zones"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(packs - 1).cast("long")))
    chosen = groups.withColumn("pack", every).join(zones, "pack").mapInPandas(choose, "group long, block long, members binary")
    return store_rows(chosen, "block-requests")


class BestRows:
    """The ``k`` best rows so far for each anchor and window of a group."""

    def __init__(self, group, k: int, same_label: bool):
        self.ids, self.labels, self.anchors = _unpacked(group, "anchor")
        self.lows, self.highs = _windows(group, len(self.ids))
        self.k, self.same_label = k, same_label
        self.scores = np.full((*self.lows.shape, k), NONE)
        self.rows = np.full((*self.lows.shape, k), LARGEST)

    def read(self, block, members: np.ndarray) -> None:
        """Compare the anchors ``members`` with a block; of equal scores, smaller ids win."""
        ids, labels, vectors = _unpacked(block, "row")
        scores = exact_products(self.anchors[members], vectors)
        usable = (self.labels[members, None] == labels) == self.same_label
        usable &= self.ids[members, None] != ids
        for window in range(self.lows.shape[1]):
            least = np.maximum(self.lows[members, window], self.scores[members, window, -1])
            inside = usable & (scores >= least[:, None]) & (scores <= self.highs[members, window, None])
            some = np.flatnonzero(inside.any(axis=1))
            if len(some):
                self._merge(members[some], window, np.where(inside[some], scores[some], NONE), ids)

    def _merge(self, anchors: np.ndarray, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        best_scores, best_rows = [self.scores[anchors, window]], [self.rows[anchors, window]]
        every = np.arange(len(anchors))
        for _ in range(min(self.k, len(ids))):
            best = scores.argmax(axis=1)  # the smallest id, as a block is sorted by id
            found = scores[every, best]
            best_scores.append(found[:, None])
            best_rows.append(np.where(found > NONE, ids[best], LARGEST)[:, None])
            scores[every, best] = NONE
        all_scores, all_rows = np.concatenate(best_scores, axis=1), np.concatenate(best_rows, axis=1)
        order = np.lexsort((all_rows, ~all_scores), axis=1)[:, : self.k]
        self.scores[anchors, window] = np.take_along_axis(all_scores, order, axis=1)
        self.rows[anchors, window] = np.take_along_axis(all_rows, order, axis=1)

    def table(self) -> pd.DataFrame:
        anchor, window, place = np.nonzero(self.scores > NONE)
        rows, scores = self.rows[anchor, window, place], self.scores[anchor, window, place]
        return pd.DataFrame({"anchor": self.ids[anchor], "window": window, "id": rows, "score": scores})


def best_in_windows(questions: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor, window, id, score, rank``: the ``k`` best rows with scores inside each window.

    ``questions`` has ``id``, ``label``, ``vector`` and the ends of the windows,
    ``lows`` and ``highs``, as many for each row.  Only rows of the anchor's own
    label count if ``same_label``, else only those of others.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        groups: dict[int, BestRows] = {}
        for row in (row for batch in batches for row in batch.itertuples()):
            if row.group not in groups:
                if len(groups) == GROUPS_HELD:
                    yield groups.pop(next(iter(groups))).table()
                groups[row.group] = BestRows(row, k, same_label)
            groups[row.group].read(row, np.frombuffer(row.members, np.int32))
        for best in groups.values():
            yield best.table()

    best_first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    packed = blocks.drop("held_labels", "low", "high")
    for first in (True, False):
        groups = _groups(questions)
        to_read = _requests(groups, blocks, same_label, first).join(groups, "group").join(packed, "block")
        lists = to_read.mapInPandas(read, "anchor long, window int, id long, score long")
        ranked = lists.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        found = store_rows(ranked, "best-rows")
        if first:
            reached = F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("reached")
            full = found.where(F.col("rank") == k).groupBy(F.col("anchor").alias("id")).agg(reached)
            raised = F.transform("lows", lambda low, i: F.greatest(low, F.try_element_at("reached", i)))
            questions = questions.join(full, "id", "left").withColumn("lows", raised).drop("reached")
    return found


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percents: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``negatives`` best rows of other labels for each anchor and each of its ``positives``.

    A row's score is the inner product of its vector with the anchor's, both
    with components x taken as floor(scale * x); ties go to smaller ids.  An
    anchor's positives are the best other rows of its label.  A negative's score
    must lie within ``percents`` of the positive's, so positives with a score
    below 0 have none.  Ids and labels are whole numbers.

    Rows without an id or label, or whose vector is null, empty, or holds a null,
    NaN or infinite component take no part, and vectors of different widths are
    never compared.  Repeated candidate rows count each; of an anchor's
    repeated rows, the one with the smallest label and vector asks.  An
    empty table gives an empty result, and other columns are ignored.
    """
    row = F.struct(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"), is_anchor.alias("asks"))
    known = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = integer_vectors(known.select(row.alias("row"), vector_col), vector_col, "row", scale).select("id.*", "vector")
    blocks = candidate_blocks(rows.drop("asks"))
    anchors = store_rows(
        rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*"),
        "anchors",
    )
    anywhere = {"lows": F.array(F.lit(NONE + 1)), "highs": F.array(F.lit(LARGEST))}
    best = best_in_windows(anchors.withColumns(anywhere), blocks, positives, same_label=True)

    def ends(percent: int, rounded: str, missing: int) -> Column:
        share = f"cast({rounded}(cast(scores[rank] as decimal(20, 0)) * {percent} / 100) as bigint)"
        return F.expr(f"transform(sequence(1, {positives}), rank -> coalesce({share}, {missing}L))")

    scores = best.groupBy(F.col("anchor").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    windows = {"lows": ends(percents[0], "ceil", 1), "highs": ends(percents[1], "floor", 0)}
    asked = store_rows(anchors.join(scores, "id").withColumns(windows).drop("scores"), "anchor-windows")
    found = best_in_windows(asked, blocks, negatives, same_label=False)
    positive = best.select(
        "anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return found.join(positive, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
