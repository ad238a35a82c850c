"""Packing tokenized documents into fixed-length training sequences by minimum bin slack.

For each sequence, a bitset subset-sum over the lengths still available finds
the fullest feasible combination that holds the longest remaining piece; those
pieces are then removed.  As pieces of equal length are interchangeable, the
search runs on the counts per length (at most one per token position, however
large the corpus), and a combination is applied as often as the counts allow.
Spark then deals the pieces out by their number within their length.
"""

from __future__ import annotations

import zlib
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plaudit.llm.byte_tokens import byte_tokenizer
from plaudit.llm.vocabulary import bound_batches, ship
from plaudit.sources.storage import new_run_dir

CAPACITY = 1024


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, out of ``counts``, whose sum is the largest possible up to ``room``."""
    mask, reach, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = reach | reach << length & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """How the pieces of each length are dealt to sequences.

    One row per length and combination: the pieces numbered from ``first`` on go
    ``times`` to a sequence, from sequence ``base`` on, at ``offset``.  The number
    of rows depends on ``capacity``, not on how many pieces there are.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    rows, base = [], 0
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        chosen = [longest, *fullest({k: n for k, n in others.items() if n}, capacity - longest)]
        times = {length: chosen.count(length) for length in dict.fromkeys(chosen)}
        repeats, offset = min(left[length] // n for length, n in times.items()), 0
        for length, n in times.items():
            rows.append((length, used[length], n, base, offset))
            offset += length * n
            used[length] += n * repeats
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        base += repeats
    frame = pd.DataFrame(rows, columns=["length", "first", "times", "base", "offset"], dtype="int64")
    return frame.sort_values(["length", "first"], ignore_index=True)


def token_pieces(
    docs: DataFrame,
    tokenizer: bytes,
    capacity: int = CAPACITY,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's token pieces: ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its ids and ``end_id``.  Longer ones are cut so that only
    piece 0 may be shorter than ``capacity``.
    """
    bound_batches(docs.sparkSession)
    shipped = ship(docs.sparkSession, tokenizer)
    fields = "piece int, start long, length long, ids_crc32 long"

    @F.pandas_udf(f"array<struct<{fields}>>")
    def cut(texts: pd.Series) -> pd.Series:
        encode = byte_tokenizer(shipped.value).encode
        end = array("I", [end_id]).tobytes()
        rows = []
        for text in texts:
            ids = (encode(text) if text else b"") + end
            size = len(ids) // 4
            edges = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
            rows.append(
                [
                    {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])}
                    for i, (a, b) in enumerate(zip(edges, edges[1:]))
                ]
            )
        return pd.Series(rows)

    return docs.select(F.col(id_col), cut(F.col(text_col)).alias("cut")).select(
        id_col, F.inline("cut")
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    Pieces are numbered within their length without ever gathering a length in
    one task: each length is spread over hashed slices that are numbered apart
    and then shifted by the sizes of the slices before them.
    """
    spark = pieces.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64(id_col, "piece"), F.lit(slices)))
    sizes = sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    shifts = sizes.select(
        "length",
        "slice",
        (F.sum("n").over(Window.partitionBy("length").orderBy("slice")) - F.col("n")).alias("shift"),
    )
    within = Window.partitionBy("length", "slice").orderBy(id_col, "piece", "ids_crc32")
    numbered = (
        sliced.withColumn("number", F.row_number().over(within) - 1)
        .join(shifts, ["length", "slice"])
        .withColumn("number", F.col("number") + F.col("shift"))
    )
    counts = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = ship(spark, plan_sequences(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        rows = plan.value
        keys = (rows["length"].to_numpy() << 48) + rows["first"].to_numpy()
        at = np.searchsorted(keys, (lengths.to_numpy() << 48) + numbers.to_numpy(), "right") - 1
        rule = rows.iloc[at]
        sequence, slot = np.divmod(numbers.to_numpy() - rule["first"].to_numpy(), rule["times"].to_numpy())
        return pd.DataFrame(
            {
                "sequence_id": rule["base"].to_numpy() + sequence,
                "offset": rule["offset"].to_numpy() + slot * lengths.to_numpy(),
            }
        )

    return numbered.withColumn("place", place("length", "number")).select(*pieces.columns, "place.*")


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    capacity: int = CAPACITY,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    Adds ``sequence_id`` and the gapless ``offset`` to the columns of
    :func:`token_pieces`.  Null and empty texts are the end id alone; repeated
    rows are packed each; an empty table gives an empty result; columns other
    than the two named are ignored.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "token-pieces")
    token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), capacity, id_col)
