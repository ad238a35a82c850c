"""Token counting, exact piece encoding and packing against the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from odd_texts import ODD_TEXTS, odd_docs

from plaudit.llm.packing import fullest, pack_documents, plan_sequences
from plaudit.llm.piece_codec import PieceCodec, round_trip, round_trip_digests
from plaudit.llm.token_counts import count_tokens
from plaudit.llm.vocabulary import Memo, tokenizer_bytes


@pytest.fixture(scope="module")
def model():
    return tokenizer_bytes("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def reference(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_counts_equal_the_library(odd_docs, model, reference):
    rows = count_tokens(odd_docs, model, limit=4096).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        n = len(reference.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 4096), text[:40]


def test_empty_table(spark, odd_docs, model):
    nothing = odd_docs.where("false")
    assert count_tokens(nothing, model).count() == 0
    assert round_trip(nothing, model).count() == 0
    assert pack_documents(nothing, tokenizer_bytes("byte_bpe_50k.json")).count() == 0


def test_codec_equals_the_library_on_random_texts(model, reference):
    codec, draw = PieceCodec(model), random.Random(5)
    signs = "abcdeéinortsu \n1234漢🙂ß'.,-="
    for _ in range(3000):
        text = "".join(draw.choice(signs) for _ in range(draw.randint(0, 50)))
        ids = [1, *reference.encode(text), 2]
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids, text
        assert codec.decode(codec.encode(text)) == reference.decode(ids)


def test_round_trip_and_digests(odd_docs, model, reference):
    full = {row.doc_id: row for row in round_trip(odd_docs, model).collect()}
    for row in round_trip_digests(odd_docs, model).collect():
        ids = [1, *reference.encode(ODD_TEXTS[row.doc_id] or ""), 2]
        packed = np.array(ids, "<u4").tobytes()
        assert bytes(full[row.doc_id].ids) == packed and row.n_tokens == len(ids)
        assert full[row.doc_id].decoded == reference.decode(ids)
        assert row.ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(reference.decode(ids).encode()).hexdigest()


def test_memo_keeps_its_first_tier():
    memo = Memo(len, {"seed": 99}, limit=3)
    assert [memo[w] for w in ("a", "bb", "ccc", "dddd", "seed", "a")] == [1, 2, 3, 4, 99, 1]
    assert len(memo) <= 4


def test_packing_keeps_every_token_once(odd_docs):
    definition = tokenizer_bytes("byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_str(definition.decode())
    rows = pack_documents(odd_docs.dropDuplicates(["doc_id"]), definition).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    total = 0
    for doc_id, own in pieces.items():
        ids = [*tokenizer.encode(ODD_TEXTS[doc_id] or "", add_special_tokens=False).ids, 2]
        total += len(ids)
        own.sort(key=lambda row: row.piece)
        assert [row.piece for row in own] == list(range(len(own)))
        assert sum(row.length for row in own) == len(ids)
        for row in own:
            part = np.array(ids[row.start : row.start + row.length], "<u4").tobytes()
            assert row.ids_crc32 == zlib.crc32(part)
            assert row.length == 1024 or row.piece == 0
    for own in sequences.values():
        own.sort(key=lambda row: row.offset)
        ends = [0, *np.cumsum([row.length for row in own]).tolist()]
        assert [row.offset for row in own] == ends[:-1] and ends[-1] <= 1024
    assert len(sequences) == -(-total // 1024)


def test_fullest_equals_trying_every_subset():
    draw = random.Random(2)
    for _ in range(200):
        items = [draw.randint(1, 30) for _ in range(draw.randint(0, 8))]
        room = draw.randint(0, 60)
        sums = {0}
        for item in items:
            sums |= {s + item for s in sums}
        chosen = fullest({k: items.count(k) for k in items}, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(k) <= items.count(k) for k in chosen)


def test_plan_size_does_not_follow_the_number_of_pieces():
    draw = random.Random(3)
    counts = {length: draw.randint(1, 20) for length in range(1, 1025)}
    few, many = plan_sequences(counts), plan_sequences({k: n * 1_000_000 for k, n in counts.items()})
    assert len(many) < 3 * len(few)
    total = sum(k * n for k, n in counts.items())
    last = few.iloc[few["base"].argmax()]
    assert last["base"] + 1 <= total / 1024 * 1.01 + 1


def test_workers_forget_texts_without_spaces():
    memo = Memo(len)
    assert [memo[chr(0x4E00 + i) * 3000] for i in range(1000)] == [3000] * 1000
    assert not memo and memo["short"] == 5 and len(memo) == 1
