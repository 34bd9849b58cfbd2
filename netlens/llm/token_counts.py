"""Token counts of whole texts, with huge documents encoded as overlapping chunks.

A chunk's encoding is right except near its cut ends. Two neighbouring chunks
overlap, and the splitter of a tokenizer reads forward only: once both chunks
start a word at the same place, all that follows is the same in both. The
counts are spliced at such a place; where an overlap holds none, it is widened.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from netlens.llm.batches import map_batches

#: Texts above this length are encoded in chunks of it.
CHUNK_CHARS = 16_384
#: What neighbouring chunks share at first.
OVERLAP_CHARS = 512
#: Word starts in a row that both chunks must share before the place counts as stable.
STABLE_WORDS = 3
#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


class TokenCounter:
    """Counts tokens as `tokenizer.encode(text, add_special_tokens=False)` gives them."""

    def __init__(self, tokenizer_json: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        self.seen: dict[str, int] = {}
        # Counts of words add up only if the tokenizer drops white space and no word crosses it.
        self.drops_space = all(self._encode(f"a{c}b").tokens == self._encode("a").tokens + self._encode("b").tokens for c in (" ", "\n", "  ", " \n")) and not any(len(self._encode(c)) for c in (" ", "\n"))

    def _encode(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def count(self, texts: list[str]) -> list[int]:
        return [self.count_huge(x) if len(x) > self.chunk_chars else n for x, n in zip(texts, self._count_short(texts), strict=True)]

    def _count_short(self, texts: list[str]) -> list[int]:
        short = [x if len(x) <= self.chunk_chars else "" for x in texts]
        if not self.drops_space:
            return [len(e) for e in self.tokenizer.encode_batch_fast(short, add_special_tokens=False)]
        split = [x.replace("\n", " ").split(" ") for x in short]
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        new = list({w for words in split for w in words}.difference(self.seen))
        self.seen.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        return [sum(map(self.seen.__getitem__, words)) for words in split]

    def count_huge(self, text: str) -> int:
        """Tokens of `text` from overlapping chunks; memory follows the chunk, not the text."""
        total, begin, end = 0, 0, min(self.chunk_chars, len(text))
        left, first = self._encode(text[:end]), 0
        while end < len(text):
            overlap = self.overlap_chars
            while True:
                start = max(begin, end - overlap)
                stop = min(start + max(self.chunk_chars, 2 * overlap), len(text))
                right = self._encode(text[start:stop])
                if start == begin:
                    # Nothing stable in the whole chunk: the wider one takes its place.
                    cut = (first, first)
                    break
                if cut := self._common_start(left, begin, first, right, start):
                    break
                overlap *= 2
            total += cut[0] - first
            left, first, begin, end = right, cut[1], start, stop
        return total + len(left) - first

    @staticmethod
    def _common_start(left: Encoding, begin: int, first: int, right: Encoding, start: int) -> tuple[int, int] | None:
        """Token indexes in both chunks of the first place from which STABLE_WORDS words start alike."""
        ours, theirs = _word_starts(left, begin, start, first), _word_starts(right, start, start, 0)
        run: list[int] = []
        # The last word of the left chunk may be cut, the first of the right one too.
        for place in sorted(ours.keys() | theirs.keys())[1:-1]:
            run = [*run, place] if place in ours and place in theirs else []
            if len(run) == STABLE_WORDS:
                return ours[run[0]], theirs[run[0]]
        return None


def _word_starts(encoding: Encoding, shift: int, least: int, first: int) -> dict[int, int]:
    """Position in the text -> index of the token that begins a word there, from `least` and token `first` on."""
    words, offsets = encoding.word_ids, encoding.offsets
    low, high = first, len(words)
    while low < high:
        middle = (low + high) // 2
        low, high = (middle + 1, high) if offsets[middle][0] + shift < least else (low, middle)
    # A character that lower-cases to several may end one word and begin the next; that is no place to cut.
    return {offsets[i][0] + shift: i for i in range(low, len(words)) if i == 0 or (words[i] is None or words[i] != words[i - 1]) and offsets[i - 1][1] <= offsets[i][0]}


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str, chunk_chars: int, overlap_chars: int) -> TokenCounter:
    return TokenCounter(tokenizer_json, chunk_chars, overlap_chars)


def count_tokens(docs: DataFrame, tokenizer_file: str, *, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """One row (doc_id, n_bytes, n_tokens) per row of `docs` (doc_id, text).

    Null and empty texts have no bytes and no tokens. Repeated rows stay as
    many rows; other columns of `docs` are not read. An empty table gives an
    empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = _counter(vocabulary.value, chunk_chars, overlap_chars)
        text = pc.fill_null(batch.column(1), "")
        n_tokens = pa.array(counter.count(text.to_pylist()), pa.int64())
        return pa.record_batch([batch.column(0), pc.binary_length(text).cast(pa.int64()), n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    return map_batches(docs.select("doc_id", docs["text"].cast("string")), count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
