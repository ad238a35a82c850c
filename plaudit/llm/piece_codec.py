"""Exact merge-type (BPE) encoding and decoding for sentencepiece models.

Merging the best-scored adjacent pair again and again is replaced by a search
over whole pieces.  A split of a text into pieces is the merge result exactly
when every two adjacent pieces are compatible, that is, when merging their
joined characters gives back these same two pieces.  The search therefore walks
forward with the longest pieces, found by an Aho-Corasick automaton, steps back
when no compatible piece fits, and marks positions already shown to fail in a
bitfield so that none is tried twice.
"""

from __future__ import annotations

import hashlib
from array import array
from itertools import groupby

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from plaudit.llm.vocabulary import Memo, bound_batches, once_per_worker, ship, spaced_parts

NORMAL, BYTE = 1, 6
SPACE = "▁"
#: Compatibility results a worker keeps, each about 150 bytes.
PAIR_LIMIT = 500_000
#: Encoded words a worker keeps, each about 200 bytes.
PART_LIMIT = 600_000


class PieceCodec:
    """Encodes and decodes texts as the sentencepiece library does for one BPE model."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        if (
            rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not (rules.add_dummy_prefix and spec.trainer_spec.byte_fallback)
            or spec.trainer_spec.model_type != spec.trainer_spec.BPE
        ):
            raise ValueError("only BPE models without text normalization, with byte fallback")
        self.edges = array("I", [spec.trainer_spec.bos_id, spec.trainer_spec.eos_id]).tobytes()
        self.ids, self.scores, self.byte_ids, self.surfaces = {}, {}, [0] * 256, []
        for i, piece in enumerate(spec.pieces):
            surface = b""
            if piece.type == NORMAL:
                if SPACE in piece.piece.lstrip(SPACE):
                    raise ValueError("a vocabulary piece spans two words")
                self.ids[piece.piece], self.scores[piece.piece] = i, piece.score
                surface = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == BYTE:
                value = int(piece.piece[3:5], 16)
                self.byte_ids[value], surface = i, bytes([value])
            self.surfaces.append(surface)
        self.pairs = Memo(self._compatible, limit=PAIR_LIMIT)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merge(piece) == [piece]:  # others never come out of merging
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.characters = frozenset(piece for piece in self.ids if len(piece) == 1)
        self.reach = max(map(len, self.ids))
        #: Each piece's longest proper prefix that is a piece too, or "".
        self.shorter = {
            piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.automaton), "")
            for piece in self.automaton
        }
        self.parts = Memo(self._encode_part, limit=PART_LIMIT)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging its best-scored adjacent pair, leftmost first."""
        pieces = list(text)
        while len(pieces) > 1:
            joined = [a + b for a, b in zip(pieces, pieces[1:])]
            ranked = [(-self.scores[p], i) for i, p in enumerate(joined) if p in self.scores]
            if not ranked:
                break
            at = min(ranked)[1]
            pieces[at : at + 2] = [joined[at]]
        return pieces

    def _compatible(self, pair: tuple[str, str]) -> bool:
        return self.merge(pair[0] + pair[1]) == list(pair)

    def longest(self, text: str, at: int) -> str:
        """The longest piece that starts at position ``at``."""
        ahead = text[at : at + self.reach]
        size = self.automaton.longest_prefix(ahead)
        while ahead[:size] not in self.shorter:
            size -= 1
        return ahead[:size]

    def split(self, text: str) -> list[str]:
        """The merge result of ``text``, whose characters are all pieces."""
        pairs, shorter = self.pairs, self.shorter
        path = [piece for _, piece in self.automaton.iter_long(text)]
        for kept, pair in enumerate(zip(path, path[1:]), 1):
            if not pairs[pair]:
                break
        else:
            return path
        piece, path = path[kept], path[:kept]
        at, failed = sum(map(len, path)), 0
        while True:
            while piece and (
                failed >> (at + len(piece)) & 1 or (path and not pairs[path[-1], piece])
            ):
                piece = shorter[piece]
            if piece:
                path.append(piece)
                at += len(piece)
                if at == len(text):
                    return path
                piece = self.longest(text, at)
            else:
                failed |= 1 << at
                last = path.pop()
                at -= len(last)
                piece = shorter[last]

    def _encode_part(self, part: str) -> bytes:
        """Ids of one word with its leading space; unknown characters become their bytes."""
        text = SPACE + part.replace(" ", SPACE)
        if self.characters.issuperset(text):
            return array("I", map(self.ids.__getitem__, self.split(text))).tobytes()
        ids: list[int] = []
        for known, run in groupby(text, self.characters.__contains__):
            if known:
                ids += map(self.ids.__getitem__, self.split("".join(run)))
            else:
                ids += map(self.byte_ids.__getitem__, "".join(run).encode())
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """All ids with begin and end, as little-endian unsigned 32-bit integers."""
        parts = spaced_parts(text.replace(SPACE, " ")) if text else ()
        return b"".join((self.edges[:4], *map(self.parts.__getitem__, parts), self.edges[4:]))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``: begin, end and the added first space vanish."""
        surfaces = self.surfaces
        raw = b"".join(map(surfaces.__getitem__, array("I", ids)))
        return raw.removeprefix(b" ").decode("utf-8", errors="replace")


def piece_codec(model: bytes) -> PieceCodec:
    """The codec of ``model``, built once per worker."""
    return once_per_worker(("piece codec", hash(model)), lambda: PieceCodec(model))


def round_trip(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``ids`` (little-endian 32-bit, with begin and end) and ``decoded`` text.

    A null text counts as empty and gives begin and end alone.  Repeated rows
    are encoded each, an empty table gives an empty result, and columns other
    than the two named are ignored.
    """
    bound_batches(docs.sparkSession)
    shipped = ship(docs.sparkSession, model)

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        codec = piece_codec(shipped.value)
        ids = [codec.encode(text or "") for text in texts]
        return pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return docs.select(F.col(id_col), both(F.col(text_col)).alias("coded")).select(id_col, "coded.*")


def round_trip_digests(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``n_tokens``, and SHA-256 of its ids and of its decoded text.

    The same rules as :func:`round_trip`; only the digests leave the worker.
    """
    bound_batches(docs.sparkSession)
    shipped = ship(docs.sparkSession, model)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        codec = piece_codec(shipped.value)
        rows = []
        for text in texts:
            ids = codec.encode(text or "")
            decoded = codec.decode(ids).encode()
            rows.append(
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest())
            )
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), digests(F.col(text_col)).alias("coded")).select(
        id_col, "coded.*"
    )
