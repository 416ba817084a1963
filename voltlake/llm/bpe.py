"""BPE token ids of whole texts, and their decoding.

For tokenizers that drop white space, the ``tokenizers`` library encodes every
distinct word once per worker and batch of texts; texts are then put together
from the ids of their words. This gives the library's own ids, because its
pre-tokenizers never join what stands on two sides of such white space. Text
without white space can be very long; it is encoded as a tree of halves
(``encode_long``). Byte-level tokenizers encode each text as a whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from voltlake.llm.byte_tokens import encoding_of
from voltlake.llm.storage import small_batches

CACHED_WORDS = 1_000_000
LONG = 4096  # characters of unsplit text that are encoded in one piece
SEPARATOR = b"\x00"

Token = tuple[int, int, int]  # start, end, id


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    """The tokenizer in a file, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splice(left: list[Token], window: list[Token], right: list[Token],
           cut: int, whole_left: bool, whole_right: bool) -> list[Token] | None:
    """``left`` up to a token that ``window`` has too, then ``window`` up to a
    token that ``right`` has too, then ``right``; None if a side has none.

    BPE ids are right exactly if every two neighbours are, and here each two
    neighbours stand together in one of the three encodings. A side that the
    window covers as a whole needs no common token.
    """
    first, last = 0, len(window)
    head: list[Token] = []
    tail: list[Token] = []
    if not whole_left:
        at = {token: k for k, token in enumerate(left)}
        first = next((k for k, token in enumerate(window) if token[1] <= cut and token in at), -1)
        if first < 0:
            return None
        head = left[:at[window[first]]]
    if not whole_right:
        at = {token: k for k, token in enumerate(right)}
        last = next((k for k in range(len(window) - 1, -1, -1)
                     if window[k][0] >= cut and window[k] in at), -1)
        if last < 0:
            return None
        tail = right[at[window[last]]:]
    return head + window[first:last] + tail


def encode_long(encode: Callable[[int, int], list[Token]], length: int, leaf: int = LONG,
                margin: int = 64) -> list[Token]:
    """Tokens of an unsplit text of ``length`` characters.

    ``encode(start, end)`` gives the tokens of a part. The parts are encoded
    in parallel and joined two by two: a window around each join is encoded
    again, and doubled until both sides agree with it.
    """
    cuts = list(range(0, length, leaf)) + [length]
    with ThreadPoolExecutor(max_workers=2) as pool:
        parts = list(pool.map(encode, cuts[:-1], cuts[1:]))
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    while len(parts) > 1:
        joined, joined_spans = [], []
        for k in range(0, len(parts) - 1, 2):
            (start, cut), (_, end) = spans[k], spans[k + 1]
            around, both = margin, None
            while both is None:
                low, high = max(start, cut - around), min(end, cut + around)
                near_left = [t for t in parts[k] if t[0] >= low]
                near_right = [t for t in parts[k + 1] if t[1] <= high]
                both = splice(near_left, encode(low, high), near_right, cut,
                              low == start, high == end)
                around *= 2
            before = [] if low == start else parts[k][:len(parts[k]) - len(near_left)]
            after = [] if high == end else parts[k + 1][len(near_right):]
            joined.append(before + both + after)
            joined_spans.append((start, end))
        if len(parts) % 2:
            joined.append(parts[-1])
            joined_spans.append(spans[-1])
        parts, spans = joined, joined_spans
    return parts[0] if parts else []


def _word_ids(tokenizer: Tokenizer, word: str, leaf: int) -> list[int]:
    """Ids of a word whose unsplit parts may be long, as the library has them."""
    suffix = tokenizer.model.end_of_word_suffix or ""

    def part(text: str) -> Callable[[int, int], list[Token]]:
        def encode(start: int, end: int) -> list[Token]:
            tokens, at = [], start
            found = tokenizer.model.tokenize(text[start:end])
            for k, token in enumerate(found):
                size = len(token.value) - (len(suffix) if k == len(found) - 1 else 0)
                tokens.append((at, at + size, token.id))
                at += size
            return tokens
        return encode

    ids: list[int] = []
    text = tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
    for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text):
        ids += [token[2] for token in encode_long(part(piece), len(piece), leaf)]
    return ids


def looked_up(known: dict, texts: list[list], learn: Callable[[list[list]], None]) -> list[list]:
    """What ``known`` has for every word of the texts, after ``learn`` has been
    called with the texts that have unknown words."""
    found = [list(map(known.get, words)) for words in texts]
    unknown = [k for k, values in enumerate(found) if None in values]
    if unknown:
        learn([texts[k] for k in unknown])
        for k in unknown:
            found[k] = list(map(known.__getitem__, texts[k]))
    return found


class WordCoder:
    """Ids and decoded text for a tokenizer that drops white space."""

    def __init__(self, tokenizer: Tokenizer, leaf: int = LONG):
        self.tokenizer, self.leaf = tokenizer, leaf
        self.separator = tokenizer.encode(SEPARATOR.decode(), add_special_tokens=False).ids
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, tuple[bytes, bytes]] = {}

    def _add(self, words: list[bytes], ids: list[list[int]]) -> None:
        texts = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        for word, own, text in zip(words, ids, texts, strict=True):
            self.known[word] = struct.pack(f"<{len(own)}I", *own), text.encode()

    def learn(self, texts: list[list[bytes]]) -> None:
        """Encode and decode the words of some texts that are not known yet."""
        words = {word for text in texts for word in text if word not in self.known}
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known.clear()
            words = {word for text in texts for word in text}
        plain = []
        for word in words:
            if len(word) > self.leaf and not any(s in word for s in self.special):
                self._add([word], [_word_ids(self.tokenizer, word.decode(), self.leaf)])
            elif SEPARATOR in word or len(word) > self.leaf:
                self._add([word], [self.tokenizer.encode(word.decode(), add_special_tokens=False).ids])
            else:
                plain.append(word)
        for at in range(0, len(plain), 1000):
            some = plain[at:at + 1000]
            joined = (b" " + SEPARATOR + b" ").join(some).decode()
            ids = self.tokenizer.encode(joined, add_special_tokens=False).ids
            ends = [k for k, own in enumerate(ids) if own == self.separator[0]] + [len(ids)]
            self._add(some, [ids[a:b] for a, b in zip([0, *(k + 1 for k in ends)], ends, strict=False)])

    def code(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """For each text: its ids as unsigned 32-bit integers, its decoded text."""
        split = [(text or "").encode().split() for text in texts]
        for found in looked_up(self.known, split, self.learn):
            ids, decoded = zip(*found, strict=True) if found else ((), ())
            yield b"".join(ids), b" ".join(filter(None, decoded))


class SpacedCoder:
    """Ids for a byte-level tokenizer, where a space belongs to the next word.

    Each text is encoded as a whole. Corpora hold so many words that occur once
    that looking words up takes longer than encoding them again."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.encoding, _ = encoding_of(json.loads(tokenizer.to_str())["model"])
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, text: str) -> np.ndarray:
        if any(special in text for special in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.encoding.encode_ordinary(text), "<u4")

    def code(self, texts: list[str | None]) -> Iterator[bytes]:
        """For each text: its ids as unsigned 32-bit integers."""
        for text in texts:
            yield self._encode(text or "").tobytes()


@lru_cache(maxsize=2)
def word_coder(path: str) -> WordCoder:
    return WordCoder(load(path))


@lru_cache(maxsize=2)
def spaced_coder(path: str) -> SpacedCoder:
    return SpacedCoder(load(path))


def _code(path: str):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(path)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for ids, decoded in coder.code(batch.column("text").to_pylist()):
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(decoded).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return code


def _encode(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(path)
        for batch in batches:
            coded = list(coder.code(batch.column("text").to_pylist()))
            ids = [np.frombuffer(x, "<u4").astype(np.int32) for x, _ in coded]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())),
                 pa.array([x.decode() for _, x in coded], pa.string())],
                ["doc_id", "ids", "decoded"])
    return encode


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` for every row of ``docs``
    (``doc_id``, ``text``), with a word-level BPE tokenizer that drops white
    space. Null and empty texts have no ids and decode to an empty text. An
    empty table gives an empty result; other columns are ignored."""
    small_batches(docs.sparkSession)
    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _encode(tokenizer_path), f"doc_id {id_type}, ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """As ``encode_and_decode``, but only the number of tokens and SHA-256
    digests of ids and decoded text, to compare two encodings of a corpus."""
    small_batches(docs.sparkSession)
    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _code(tokenizer_path),
        f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def corpus_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
