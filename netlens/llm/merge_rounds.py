"""Byte-pair encoding in numpy: the words of many texts are merged together, round by round.

The symbols of all words that a worker hasn't met yet lie in one flat array.
A round looks up the rank of every pair of neighbours by binary search and
merges the lowest-ranked pairs of each word; words without such a pair are
done. Ids are those of the tokenizers library for the same vocabulary file.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from netlens.llm.batches import map_batches
from netlens.llm.byte_bpe import WORD_PATTERN, byte_characters
from netlens.llm.pieces import pieces

#: Characters of the words whose ids a worker remembers before it starts afresh.
REMEMBERED = 1 << 24

_WORD = regex.compile(WORD_PATTERN)
_NONE = np.iinfo(np.int32).max


class _Numbers(dict):
    """The number of each word, in the order in which they were first asked for."""

    def __init__(self):
        self.fresh: list[str] = []
        self.characters = 0

    def __missing__(self, word: str) -> int:
        self.fresh.append(word)
        self.characters += len(word)
        number = self[word] = len(self)
        return number


class MergeRounds:
    """Encodes and decodes with the vocabulary of a tokenizers file, a byte-level BPE without normaliser."""

    def __init__(self, tokenizer_json: bytes):
        file = json.loads(tokenizer_json)
        model, split = file["model"], file["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True) or file["normalizer"] or model.get("ignore_merges"):
            raise ValueError("not a plain byte-level BPE vocabulary")
        characters = byte_characters()
        byte_of, vocabulary = {c: b for b, c in enumerate(characters)}, model["vocab"]
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        left, right, merged = (np.array([vocabulary[t] for t in column], np.int64) for column in zip(*((a, b, a + b) for a, b in pairs), strict=True)) if pairs else np.zeros((3, 0), np.int64)
        self.size = max(vocabulary.values()) + 1
        learnt = np.full(self.size, -1)
        learnt[merged[::-1]] = np.arange(len(merged))[::-1]
        if (np.maximum(learnt[left], learnt[right]) >= np.arange(len(merged))).any():
            raise ValueError("a merge comes before those of its parts")
        keys = left * self.size + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int32), merged[order].astype(np.int32)
        self.byte_ids = np.array([vocabulary[c] for c in characters], np.int32)

        self.token_bytes = [b""] * self.size
        for token, number in vocabulary.items():
            self.token_bytes[number] = bytes(map(byte_of.__getitem__, token)) if byte_of.keys() >= set(token) else token.encode()
        #: No token is made of more symbols.
        self.reach = max(map(len, self.token_bytes))
        self.added = {token["content"]: token["id"] for token in file["added_tokens"]}
        if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in file["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings aren't supported")
        self.token_bytes += [b""] * (max(self.added.values(), default=-1) + 1 - self.size)
        for content, number in self.added.items():
            self.token_bytes[number] = content.encode()
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self._forget()

    def _forget(self) -> None:
        # Added tokens are known by their ids, all other words by their text.
        self.numbers = _Numbers()
        self.numbers.update((number, i) for i, number in enumerate(self.added.values()))
        self.ids, self.first = np.array([*self.added.values()], np.int32), np.arange(len(self.added) + 1)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; the contents of added tokens in a text are those tokens."""
        if self.numbers.characters > REMEMBERED:
            self._forget()
        numbers = [np.concatenate([np.zeros(0, np.int32), *self._word_numbers(text)]) for text in texts]
        if self.numbers.fresh:
            ids, sizes = self.merge(self.numbers.fresh)
            self.ids, self.first = np.concatenate([self.ids, ids]), np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
            self.numbers.fresh = []
        return list(map(self._ids, numbers))

    def _word_numbers(self, text: str) -> Iterator[np.ndarray]:
        for i, segment in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                yield np.array([self.numbers[self.added[segment]]], np.int32)
            else:
                for piece in pieces(segment):
                    yield np.fromiter(map(self.numbers.__getitem__, _WORD.findall(piece)), np.int32)

    def _ids(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self.first[numbers + 1] - self.first[numbers]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(self.first[numbers] - ends + sizes, sizes)]

    def _pair_ranks(self, symbols: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Place in `keys` of each symbol and the next one of its word; the last place is that of pairs that never merge."""
        keys = symbols[:-1].astype(np.int64) * self.size + symbols[1:]
        found = np.searchsorted(self.keys, keys)
        found[found == len(self.keys)] = 0
        return np.append(np.where((of[:-1] == of[1:]) & (self.keys[found] == keys), found, len(self.keys)), len(self.keys)) if len(self.keys) else np.zeros(len(symbols), np.int64)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words one after another, number of ids of each).

        Long words are looked at in stretches as long as the longest token. The
        lowest pair of a stretch and its neighbours can merge at once, because
        no token that forms elsewhere in the word reaches it before its turn.
        """
        buffers = pa.array(words, pa.large_string()).buffers()
        bounds = np.frombuffer(buffers[1], np.int64, len(words) + 1)
        symbols, of = self.byte_ids[np.frombuffer(buffers[2], np.uint8, bounds[-1])], np.repeat(np.arange(len(words)), np.diff(bounds))
        done = []
        ranks = np.append(self.ranks, _NONE)
        while len(symbols):
            pairs = self._pair_ranks(symbols, of)
            rank = ranks[pairs]
            heads = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            sizes = np.diff(np.append(heads, len(symbols)))
            place = np.arange(len(symbols)) - np.repeat(heads, sizes)
            starts = np.flatnonzero(place % self.reach == 0)
            lowest = np.minimum.reduceat(rank, starts)
            beside = np.where(of[starts[1:]] == of[starts[:-1]], 0, _NONE)
            least = lowest.copy()
            np.minimum(least[1:], np.maximum(lowest[:-1], beside), out=least[1:])
            np.minimum(least[:-1], np.maximum(lowest[1:], beside), out=least[:-1])
            chosen = (rank < _NONE) & (rank == np.repeat(least, np.diff(np.append(starts, len(symbols)))))

            # Of pairs that overlap, as in "aaa", every other one merges, counted from the first.
            follows = np.append(False, (rank[1:] == rank[:-1]) & (rank[1:] < _NONE))
            first = np.flatnonzero(chosen & ~np.append(False, chosen[:-1] & follows[1:]))
            run = np.searchsorted(first, np.flatnonzero(chosen), "right") - 1
            at = np.flatnonzero(chosen)
            at = at[((at - first[run]) % 2 == 0) & ~follows[first[run]]]
            symbols[at] = self.merged[pairs[at]]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False

            # Words without a pair to merge are done.
            ended = np.repeat(np.minimum.reduceat(rank, heads) == _NONE, sizes)
            done.append((of[ended], symbols[ended]))
            left &= ~ended
            symbols, of = symbols[left], of[left]
        of, ids = (np.concatenate(column) for column in zip((np.zeros(0, np.int64), np.zeros(0, np.int32)), *done, strict=True))
        return ids[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(words))

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of the ids; bytes that don't form a character become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist() if isinstance(ids, np.ndarray) else ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(tokenizer_json: bytes) -> MergeRounds:
    return MergeRounds(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row (doc_id, ids array<int>) per row of `docs` (doc_id, text), by the vocabulary in the file `tokenizer_json`.

    Null and empty texts have no ids. Texts of any length are encoded whole, in
    parts; memory follows the longest word. Repeated rows stay as many rows, an
    empty table gives an empty one, and other columns are not read.
    """
    vocabulary = broadcast_file(docs, tokenizer_json)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = codec(vocabulary.value).encode(pc.fill_null(batch.column(1), "").to_pylist())
        return pa.record_batch([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return map_batches(docs.select("doc_id", docs["text"].cast("string")), encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row (doc_id, text) per row of `encoded` (doc_id, ids); null ids decode to the empty text."""
    vocabulary = broadcast_file(encoded, tokenizer_json)

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = codec(vocabulary.value)
        return pa.record_batch([batch.column(0), pa.array([own.decode(ids or []) for ids in batch.column(1).to_pylist()], pa.string())], ["doc_id", "text"])

    return map_batches(encoded.select("doc_id", "ids"), decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def encoding_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): ids as little-endian unsigned 32-bit integers, text as UTF-8.

    Encoding and decoding share one pass, so the ids never leave the worker.
    """
    vocabulary = broadcast_file(docs, tokenizer_json)

    def digests(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = codec(vocabulary.value)
        ids = own.encode(pc.fill_null(batch.column(1), "").to_pylist())
        columns = [[len(x) for x in ids], [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], [hashlib.sha256(own.decode(x).encode()).hexdigest() for x in ids]]
        return pa.record_batch([batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs.select("doc_id", docs["text"].cast("string")), digests, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def broadcast_file(df: DataFrame, path: str) -> Broadcast:
    """A vocabulary file, sent to the executors once."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
