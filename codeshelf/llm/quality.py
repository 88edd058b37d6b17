"""Document quality by votes of the nearest labelled documents in a latent semantic space.

Documents are TF-IDF vectors over hashed character n-grams (case and signs kept) and over words
said again and again. Document frequencies come from the whole corpus; the latent
space is the truncated singular value decomposition of a bounded labelled sample. The
sample's latent vectors are broadcast, every document is compared with all of them in exact
blocked cosine products, and its nearest neighbours vote with their similarity as weight.

The sample takes up to ``per_label`` documents of either label, so that the rarer one has enough
neighbours; votes are then weighted back to how common each label is. Null and empty texts get
the share of label 1 as their score, and all texts get 0.5 if nothing is labelled. Scores depend on
texts alone; other columns are neither read nor changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeshelf.llm.ngrams import document_frequencies, gram_counts, labelled_sample, rarity, weighted

GRAMS = 4_096
# Features that tell of repeated words. Several, as a single one would drown among the n-grams.
REPEATS = 4
SIZE = GRAMS + REPEATS
BLOCK = 256


def quality_features(text: str) -> np.ndarray:
    """N-gram counts, and how many words, beyond two and one in twenty, equal the word before."""
    words = text.split()
    repeated = max(0, sum(map(eq, words, words[1:])) - len(words) // 20 - 2)
    return np.concatenate([gram_counts(text, GRAMS), np.full(REPEATS, repeated)])


class Neighbours(NamedTuple):
    """Labelled documents in latent space."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray  # of a vote for either label
    share: float  # of label 1


def latent_axes(rows: np.ndarray, rank: int, rounds: int = 4) -> np.ndarray:
    """Leading right singular vectors, by subspace iteration."""
    axes = np.random.default_rng(11).standard_normal((rows.shape[1], min(rank, *rows.shape))).astype(np.float32)
    for _ in range(rounds):
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
    return axes


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_neighbours(docs: DataFrame, labels: DataFrame, per_label: int = 1_000, rank: int = 48) -> Neighbours | None:
    """Place labelled documents; ``labels`` holds ``(doc_id, label)`` with labels 0 and 1."""
    counts, marks = labelled_sample(docs, labels, per_label, 2 * per_label, quality_features)
    if not marks:
        return None
    idf = rarity(*document_frequencies(docs, quality_features, SIZE))
    rows = weighted(counts, idf)
    axes = latent_axes(rows, rank)
    marks = np.array(marks)
    counted = {r.label: r["count"] for r in labels.filter("label IN (0, 1)").groupBy("label").count().collect()}
    corpus = np.array([counted.get(0, 0), counted.get(1, 0)], float)
    weights = corpus / np.maximum(np.bincount(marks, minlength=2), 1)
    return Neighbours(idf, axes, _unit(rows @ axes), marks, weights, float(corpus[1] / corpus.sum()))


def vote(model: Neighbours, counts: np.ndarray, nearest: int) -> np.ndarray:
    """Share of label 1 among each row's nearest labelled documents, weighted by cosine."""
    cosines = _unit(weighted(counts, model.idf) @ model.axes) @ model.vectors.T
    nearest = min(nearest, cosines.shape[1])
    at = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
    votes = np.maximum(np.take_along_axis(cosines, at, 1), 0) * model.weights[model.labels[at]]
    total = votes.sum(axis=1)
    return np.where(total > 0, (votes * model.labels[at]).sum(axis=1) / np.maximum(total, 1e-12), model.share)


def quality_score(text: Column, model: Neighbours | None, nearest: int = 15) -> Column:
    """Score (double, 0 to 1) of each whole text: higher where label 1 is likelier."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [np.empty(0)]
            for a in range(0, len(texts), BLOCK):
                counts = np.array([quality_features(t.as_py() or "") for t in texts[a : a + BLOCK]])
                scores.append(vote(model, counts, nearest).clip(0, 1))
            yield pa.array(np.concatenate(scores), pa.float64())

    return scored(text)


def remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id as text, modulo; splits documents into training and held-out folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def training_labels(labels: DataFrame) -> DataFrame:
    """Quality labels of the documents that may be learned from: three in four."""
    return labels.filter(remainder(F.col("doc_id"), 4) != 2).select("doc_id", F.col("quality").alias("label"))
