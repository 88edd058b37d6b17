"""Language identification by sparse multinomial logistic regression.

Texts are TF-IDF vectors over hashed, lower-cased character n-grams. Weights are trained by
follow-the-regularised-leader with elastic-net penalties: the L1 part keeps weights of features
that tell nothing at zero, the L2 part keeps the others small. One temperature, fitted on a
part of the sample kept out of training, makes the scores honest probabilities.

Document frequencies come from all documents that may be learned from; weights come from a bounded
sample of up to ``per_language`` of each language and ``most`` in all. A text that is null or
has no letter is ``und`` with score 0, and so is every text if nothing could be learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeshelf.llm.ngrams import document_frequencies, gram_counts, labelled_sample, rarity, weighted

SIZE = 8_192
BLOCK = 128
UNDETERMINED = "und"


def language_features(text: str) -> np.ndarray:
    return gram_counts(text.lower(), SIZE)


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def language_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Undampened term frequencies, so that a quoted passage weighs no more than its length."""
    return weighted(counts, idf, np.asarray)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(
    rows: np.ndarray, labels: np.ndarray, classes: int, passes: int = 3, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.05
) -> np.ndarray:
    """Weights ``(feature, class)`` after ``passes`` over the rows in random order."""
    z, n = np.zeros((2, rows.shape[1], classes), np.float32)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    rng = np.random.default_rng(13)
    for i in np.concatenate([rng.permutation(len(rows)) for _ in range(passes)]):
        at = np.flatnonzero(rows[i])
        x, w = rows[i, at], weights(at)
        error = softmax(x @ w)
        error[labels[i]] -= 1
        gradient = x[:, None] * error
        grown = n[at] + gradient**2
        z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
        n[at] = grown
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 10, 60)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def fit_languages(docs: DataFrame, per_language: int = 500, most: int = 4_000) -> LanguageModel | None:
    """Learn from all given ``docs`` with a ``lang``."""
    docs = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    counts, names = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language, most, language_features)
    if not names:
        return None
    idf = rarity(*document_frequencies(docs, language_features, SIZE))
    languages = sorted(set(names))
    rows, labels = language_vectors(counts, idf), np.array([languages.index(x) for x in names])
    kept_out = np.arange(len(rows)) % 5 == 4
    weights = train_ftrl(rows[~kept_out], labels[~kept_out], len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(rows[kept_out] @ weights, labels[kept_out]))


def predicted_language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang`` and ``score`` (probability, 0 to 1) for each whole text."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            langs, scores = [UNDETERMINED] * len(column), np.zeros(len(column))
            texts = [(n, t) for n, t in enumerate(x.as_py() or "" for x in column) if model and any(map(str.isalpha, t))]
            for a in range(0, len(texts), BLOCK):
                part = texts[a : a + BLOCK]
                odds = softmax(language_vectors(np.array([language_features(t) for _, t in part]), model.idf) @ model.weights / model.temperature)
                for (n, _), row in zip(part, odds, strict=True):
                    best = int(row.argmax())
                    langs[n], scores[n] = model.languages[best], min(float(row[best]), 1.0)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return predicted(text)
