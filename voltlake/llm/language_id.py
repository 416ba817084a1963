"""Language identification by sparse multinomial logistic regression on
character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.storage import small_batches

FEATURES = 2**15
ORDERS = (1, 2, 3)
TRAINING_ROWS = 4000  # at most so many labelled documents are learnt from
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Weights (language x n-gram), inverse document frequencies, temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of 1 to 3 characters occurs in the
    lower-cased text with single spaces."""
    codes = np.frombuffer(" ".join(text.lower().split()).encode("utf-32-le", "surrogatepass"),
                          np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(codes), 2**20):
        part = codes[at:at + 2**20 + max(ORDERS) - 1]
        grams = np.zeros(len(part), np.uint32)
        for n in ORDERS:
            if len(part) < n:
                break
            size = len(part) - n + 1
            grams = (grams[:size] * np.uint32(0x01000193)) ^ part[n - 1:]
            own = grams[:min(size, 2**20)] * np.uint32(0x9E3779B1) + np.uint32(n)
            counts += np.bincount(own >> np.uint32(17), minlength=FEATURES)
    return counts


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features that occur and their weights: damped counts times rarity, of length 1."""
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    norm = np.sqrt((values**2).sum())
    return at, (values / norm if norm else values)


def probabilities(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_regularised_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
                                  classes: int, passes: int = 3, rate: float = 0.5,
                                  l1: float = 0.05, l2: float = 0.01) -> np.ndarray:
    """Weights after ``passes`` over the rows. Each step solves for the weights
    that fit all gradients so far under an elastic-net penalty; the absolute
    part of it keeps most weights at zero."""
    z, n = np.zeros((classes, FEATURES)), np.zeros((classes, FEATURES))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, values = rows[k]
            own_z, own_n = z[:, at], n[:, at]
            weights = solved(own_z, own_n)
            error = probabilities(weights @ values)
            error[labels[k]] -= 1
            gradient = error[:, None] * values
            more = own_n + gradient**2
            z[:, at] = own_z + gradient - (np.sqrt(more) - np.sqrt(own_n)) / rate * weights
            n[:, at] = more
    return solved(z, n)


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which held-back labels are likeliest."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.02, 20, 120)
    loss = [-np.log(probabilities(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
            for t in grid]
    return float(grid[int(np.argmin(loss))])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, rows = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch.column("text"):
            seen += ngram_counts(text.as_py() or "") > 0
            rows += 1
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays(
        [pa.array([-1, *at], pa.int32()), pa.array([rows, *seen[at]], pa.int64())], ["feature", "n"])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [ngram_counts(text.as_py() or "") for text in batch.column("text")]
        at = [np.flatnonzero(c).astype(np.int32) for c in counts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(at, pa.list_(pa.int32())),
             pa.array([c[k].astype(np.int32) for c, k in zip(counts, at, strict=True)],
                      pa.list_(pa.int32()))], ["lang", "features", "counts"])


def fit_language_model(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn from ``doc_id``, ``text`` and ``lang``; None without any label.

    Document frequencies cover all labelled rows. Weights and temperature are
    learnt from about ``rows`` of them, chosen by a hash of ``doc_id`` and
    evenly from the languages, a fifth of it held back for the temperature.
    """
    small_batches(labelled.sparkSession)
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    found = (labelled.select("text").mapInArrow(_document_frequencies, "feature int, n long")
             .groupBy("feature").agg(F.sum("n").alias("n")).collect())
    frequency = np.zeros(FEATURES)
    total = next(r["n"] for r in found if r["feature"] < 0)
    for r in found:
        if r["feature"] >= 0:
            frequency[r["feature"]] = r["n"]
    idf = np.log((1 + total) / (1 + frequency)) + 1
    languages = sorted(sizes)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in
                                        (k, rows / len(languages) / sizes[k])]), F.col("lang"))
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")), F.lit(2**30)) / 2**30
    sample = (labelled.where(place < share).select("text", "lang")
              .mapInArrow(_vectors, "lang string, features array<int>, counts array<int>")
              .limit(2 * rows).toPandas())
    vectors = []
    for at, counts in zip(sample["features"], sample["counts"], strict=True):
        dense = np.zeros(FEATURES)
        dense[at] = counts
        vectors.append(tf_idf(dense, idf))
    labels = np.array([languages.index(x) for x in sample["lang"]], int)
    held = np.arange(len(labels)) % 5 == 4
    weights = follow_the_regularised_leader([v for v, h in zip(vectors, held, strict=True) if not h],
                                            labels[~held], len(languages))
    scores = np.array([weights[:, v[0]] @ v[1] for v, h in zip(vectors, held, strict=True) if h])
    return LanguageModel(languages, weights.astype(np.float32), idf.astype(np.float32),
                         fitted_temperature(scores, labels[held]))


def _predict(model: LanguageModel | None):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                if model is None or not any(map(str.isalpha, text)):
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at, values = tf_idf(ngram_counts(text), model.idf)
                p = probabilities(model.weights[:, at] @ values / model.temperature)
                languages.append(model.languages[int(p.argmax())])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["row", "lang_pred", "score"])
    return predict


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``row`` (all columns of ``docs`` as a struct), ``lang_pred`` and
    ``score``, the calibrated probability of that language, for every row.

    Only ``text`` is looked at, in full. Texts that are null or have no letter
    get ``und`` and 0, as do all without a model. An empty table gives an
    empty result.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_predict(model), f"row {kind}, lang_pred string, score double")


def known_language_only(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, with all columns. The
    model learns from the rows that have a ``lang``. If there are none, all rows
    whose text has a letter stay."""
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (identify_languages(docs, model)
            .where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
            .select("row.*"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents that the model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the
    held-out third."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")
