"""Token ids of whole texts under a byte-level BPE tokenizer file."""

from __future__ import annotations

import json

import tiktoken

from plaudit.llm.vocabulary import once_per_worker

#: How a byte-level tokenizer cuts a text before merging: contractions, then
#: letters, numbers and other signs with one leading space, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Ids as the tokenizer file's own library gives them, without added special tokens."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        steps = spec["pre_tokenizer"]
        if spec["normalizer"] or steps["type"] != "ByteLevel" or steps["add_prefix_space"]:
            raise ValueError("only plain byte-level tokenizers without a prefix space")
        signs = _byte_signs()
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {
            bytes(map(signs.__getitem__, token)): i
            for token, i in spec["model"]["vocab"].items()
            if token not in special
        }
        self.encoding = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; special strings become their ids."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def byte_tokenizer(definition: bytes) -> ByteTokenizer:
    """The tokenizer of a file's bytes, built once per worker."""
    return once_per_worker(("byte tokenizer", hash(definition)), lambda: ByteTokenizer(definition))
