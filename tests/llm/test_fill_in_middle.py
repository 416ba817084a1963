"""Fill-in-the-middle texts against a plain version, and back again."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltlake.llm.fill_in_middle import RankIndex, fill_in_middle, original_text


def plain_version(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    draw = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draw[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_a_plain_version(spark, odd_docs):
    texts = ["a\nb\nc\nd", "\n\n\n", "é\n日本\r\n😀", "x <P> y\nz", "ends with <S\n<", "one line\n",
             "\n".join(str(k) * (k % 7) for k in range(5000))] * 8
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    given = sorted(docs.collect(), key=str)
    found = fill_in_middle(docs).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, ((r[0], *r[1:6]) for r in found))) == sorted(
        str((r["doc_id"], *plain_version(r["doc_id"], r["text"]))) for r in given)
    assert sorted((str(r["doc_id"]), r["back"]) for r in found) == sorted(
        (str(r["doc_id"]), r["text"] or "") for r in given)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_rate_and_empty_table(spark, odd_docs):
    assert {r["form"] for r in fill_in_middle(odd_docs, rate=0).collect()} == {"plain"}
    assert {r["form"] for r in fill_in_middle(odd_docs, spm_rate=100).collect()} == {"plain", "spm"}
    assert fill_in_middle(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize("error", [0, 5, 32_000])
def test_rank_index_is_exact(error):
    steps = np.random.default_rng(1).integers(0, 3, 5000) ** 9 + 1
    offsets = np.concatenate([[0], np.cumsum(steps)])
    index = RankIndex(offsets, error)
    assert (index[np.arange(len(offsets))] == offsets).all()
    assert len(index.ranks) < len(offsets)
    assert RankIndex(np.array([0]))[np.array([0])] == 0
