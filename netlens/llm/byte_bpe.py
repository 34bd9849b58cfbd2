"""Byte-level byte-pair encoding of whole texts, and its exact inverse.

The vocabulary is a rank file: one base64 token and its rank a line. The
tiktoken library encodes by it. Where a token's place in the text is wanted,
the tokenizers library does. That one works on characters, so each of the 256
byte values gets a printable character of its own. Decoding joins the bytes of
the tokens, as a character's bytes may lie in several.
"""

from __future__ import annotations

import base64
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from netlens.llm.batches import map_batches
from netlens.llm.pieces import PIECE, pieces

#: How byte-level vocabularies split a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The character of each byte value: itself if Latin-1 prints it, else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteBpe:
    """Encodes text to ranks and back."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.token_bytes = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.token_bytes[rank] = token

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The same vocabulary for the tokenizers library, whose byte-level splitter has the same pattern built in."""
        ranks = self.ranks
        characters = byte_characters()
        text = {token: "".join(characters[b] for b in token) for token in ranks}
        # Any two neighbours whose bytes together are a token may merge, the lowest rank first.
        merges = [(text[token[:i]], text[token[i:]]) for token in sorted(ranks, key=ranks.__getitem__) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        tokenizer = Tokenizer(models.BPE({text[token]: rank for token, rank in ranks.items()}, merges, cache_capacity=20_000))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        return tokenizer

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        # One part at a time: a list of ids takes many times the memory of their array.
        return [np.concatenate([np.array(self._part_ids(part), "<u4") for part in pieces(text)]) for text in texts]

    def _part_ids(self, part: str) -> list[int]:
        # A part can only be this long without a place to cut it. If that is white space, tiktoken's splitter runs out of stack.
        if len(part) > 2 * PIECE:
            return self.tokenizer.encode(part, add_special_tokens=False).ids
        return self.encoding.encode_ordinary(part)

    def encode_with_offsets(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text, and the characters (start, end) that each covers; parts of one character share its place."""
        found = []
        for text in texts:
            ids, places, at = [], [], 0
            for part in pieces(text):
                encoding = self.tokenizer.encode(part, add_special_tokens=False)
                ids.append(np.array(encoding.ids, np.int32))
                places.append(np.array(encoding.offsets, np.int32).reshape(-1, 2) + at)
                at += len(part)
            found.append((np.concatenate(ids), np.concatenate(places)))
        return found

    def decode(self, ids: np.ndarray | list[int]) -> bytes:
        """The bytes of the ids; they are valid UTF-8 only as a whole."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist() if isinstance(ids, np.ndarray) else ids))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, rank_file: str, *, offsets: bool = False) -> DataFrame:
    """One row (doc_id, ids array<int>[, starts array<int>, ends array<int>]) per row of `docs` (doc_id, text).

    Offsets count characters. Null and empty texts have no ids. Texts of any
    length are encoded whole, in parts. Repeated rows stay as many rows, an empty
    table gives an empty one, and other columns are not read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_read(rank_file))
    names = ["doc_id", "ids", *(["starts", "ends"] if offsets else [])]

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, texts = codec(vocabulary.value), pc.fill_null(batch.column(1), "").to_pylist()
        if offsets:
            found = own.encode_with_offsets(texts)
            lists = [[ids for ids, _ in found], [at[:, 0] for _, at in found], [at[:, 1] for _, at in found]]
        else:
            lists = [own.encode(texts)]
        return pa.record_batch([batch.column(0), *(pa.array(x, pa.list_(pa.int32())) for x in lists)], names)

    kinds = ", ".join(f"{name} array<int>" for name in names[1:])
    return map_batches(docs.select("doc_id", docs["text"].cast("string")), encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {kinds}")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """One row (doc_id, decoded binary) per row of `encoded` (doc_id, ids); null ids decode to no bytes."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(_read(rank_file))

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = codec(vocabulary.value)
        return pa.record_batch([batch.column(0), pa.array([own.decode(ids or []) for ids in batch.column(1).to_pylist()], pa.binary())], ["doc_id", "decoded"])

    return map_batches(encoded.select("doc_id", "ids"), decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, decoded binary")
