"""Aligned tokens against a plain two-pointer merge with the original libraries."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from voltlake.llm.byte_tokens import byte_encoding
from voltlake.llm.token_alignment import align_tokens, merge_in_lockstep, rate_links


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark, odd_docs):
    """Odd rows and texts that name special tokens or hold what the second
    tokenizer changes."""
    texts = ["<|endoftext|> and <s></s><unk>", "a ▁ b", "tab\there\r\n\n  x", "the cat the cat",
             "don't 12345 naïve 日本語", "\x00\x01", "the dog " * 300]
    return odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))


def plain_alignment(text, a, b):
    """Groups of ids, and links as pairs of ids."""
    text = text or ""
    a.encode_special_tokens = True
    a_ids = a.encode(" " + text, add_special_tokens=False).ids
    b_ids = b.encode(text)
    table = {c: bytes([k]) for k, c in enumerate(_alphabet())}
    a_bytes = [b"".join(table[c] for c in a.id_to_token(k)) for k in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k)
               else b.id_to_piece(k).replace("▁", " ").encode() for k in b_ids]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], []
    groups, links, i, j, a_at, b_at = [([], [])], [], 0, 0, len(a_bytes[0]), len(b_bytes[0])
    while i < len(a_ids):
        links.append((a_ids[i], b_ids[j]))
        first, second = a_at <= b_at, b_at <= a_at
        if first:
            groups[-1][0].append(a_ids[i])
            i += 1
            a_at += len(a_bytes[i]) if i < len(a_ids) else 0
        if second:
            groups[-1][1].append(b_ids[j])
            j += 1
            b_at += len(b_bytes[j]) if j < len(b_ids) else 0
        if first and second and i < len(a_ids):
            groups.append(([], []))
    return groups, links


def _alphabet():
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [k for k in range(256) if 0x21 <= k < 0x7F or k > 0xA0 and k != 0xAD]
    hidden = [k for k in range(256) if k not in shown]
    return [chr(k if k in shown else 256 + hidden.index(k)) for k in range(256)]


def test_links_and_groups_equal_a_plain_merge(spark, docs, paths):
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    given = docs.collect()
    plain = [plain_alignment(r["text"], a, b) for r in given]
    documents = Counter(pair for _, links in plain for pair in set(links))
    highest = defaultdict(int)
    for (first, _), count in documents.items():
        highest[first] = max(highest[first], count)
    wanted = []
    for row, (groups, links) in zip(given, plain, strict=True):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        counts = [documents[pair] for pair in links]
        wanted.append((row["doc_id"], sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups),
                       len(groups), len(links),
                       sum(n == highest[first] for n, (first, _) in zip(counts, links, strict=True)), sum(counts),
                       hashlib.sha256(text.encode()).hexdigest() if text else ""))
    assert sorted(map(str, map(tuple, rate_links(docs, *paths).collect()))) == sorted(map(str, wanted))
    assert sum(bool(links) for _, links in plain) >= 9

    for row in align_tokens(docs, *paths).collect():
        groups = next(g for r, (g, _) in zip(given, plain, strict=True) if r["doc_id"] == row["doc_id"])
        cuts = list(zip([0, *row["a_cuts"]], row["a_cuts"], [0, *row["b_cuts"]], row["b_cuts"], strict=False))
        assert [(row["a_ids"][p:q], row["b_ids"][r:s]) for p, q, r, s in cuts] == groups


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_any_stretch_gives_the_same_links(stretch):
    order = np.random.default_rng(2)
    a = np.append(np.sort(order.choice(2000, 700, replace=False)) + 1, 2001)
    b = np.append(np.sort(order.choice(2000, 500, replace=False)) + 1, 2001)
    links_a, links_b, a_cut, b_cut = merge_in_lockstep(a, b, stretch)
    starts = [(np.append(0, ends[:-1]), ends) for ends in (a, b)]
    overlap = (starts[0][0][:, None] < b) & (starts[1][0] < a[:, None])
    assert set(zip(links_a.tolist(), links_b.tolist(), strict=True)) == set(map(tuple, np.argwhere(overlap).tolist()))
    assert len(links_a) == overlap.sum()
    assert (a[a_cut] == np.intersect1d(a, b)).all() and (b[b_cut] == np.intersect1d(a, b)).all()


def test_empty_table_and_wrong_order(docs, paths, tmp_path):
    assert rate_links(docs.limit(0), *paths).collect() == []
    assert align_tokens(docs.limit(0), *paths).collect() == []
    file = tmp_path / "unordered.json"
    file.write_text('{"model": {"vocab": {"ab": 5, "bc": 4}, "merges": ["a b", "b c"]}}')
    with pytest.raises(ValueError, match="order of the merges"):
        byte_encoding(str(file))
