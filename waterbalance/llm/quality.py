"""Text quality from supervised subword embeddings.

A text is the average of learned vectors, one for each hashed word and byte
n-gram in it; a softmax layer turns the average into class probabilities.
Vectors and layer are trained together by stochastic gradient descent on a
bounded sample of labelled texts.  For scoring, each feature's vector and the
layer collapse into one number, so a text costs one lookup per feature.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterbalance.llm import words as W

BUCKETS = 1 << 17   # features are hashed into so many vectors; the last is in every text
WIDTH = 16          # of the learned vectors
GRAM = 4            # bytes of an n-gram
SAMPLE = 6_000      # labelled texts, about, that the model is fitted on
EPOCHS = 4
RATE = 0.1


def features(part: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and n-gram, grouped by text, and each text's first
    place; every text also has the common feature."""
    half = np.uint64(BUCKETS // 2)
    word = (part.codes % (half - np.uint64(1))).astype(np.int64)
    # A word that repeats the one before it is the same feature for all words.
    repeats = np.flatnonzero(part.codes[1:] == part.codes[:-1]) + 1
    word[repeats[~np.isin(repeats, part.first)]] = half - np.uint64(1)
    code = part.data.astype(np.uint32)
    for following in part.following(GRAM - 1):
        code = (code << np.uint32(8)) ^ following
    gram = ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64) % (BUCKETS // 2 - 1) + BUCKETS // 2
    sizes = np.diff(part.first) + np.diff(part.text_start) + 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    out = np.full(first[-1], BUCKETS - 1)
    text = np.arange(part.texts)
    out[np.arange(len(word)) + np.repeat(first[:-1] - part.first[:-1], np.diff(part.first))] = word
    shift = first[:-1] + np.diff(part.first) - part.text_start[:-1]
    out[np.arange(len(gram)) + np.repeat(shift[text], np.diff(part.text_start))] = gram
    return out, first


def train(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, rate: float = RATE) -> np.ndarray:
    """Fit the vectors and the softmax layer; returns each bucket's pull
    towards class 1 (the log odds of a text are the mean over its features)."""
    rng = np.random.default_rng(5)
    examples = []
    for part in W.words_of(texts):
        found, first = features(part)
        for t in range(part.texts):
            bucket, count = np.unique(found[first[t]:first[t + 1]], return_counts=True)
            examples.append((bucket, (count / count.sum()).astype(np.float32)))
    vectors = rng.uniform(-1, 1, (BUCKETS, WIDTH)).astype(np.float32) / WIDTH
    layer = np.zeros((WIDTH, 2), np.float32)
    for step in range(epochs * len(examples)):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        at = order[step % len(examples)]
        bucket, share = examples[at]
        hidden = share @ vectors[bucket]
        output = np.exp(hidden @ layer - (hidden @ layer).max())
        error = output / output.sum()
        error[labels[at]] -= 1
        pace = rate * (1 - step / (epochs * len(examples)))
        back = layer @ error
        layer -= pace * np.outer(hidden, error)
        # Features of a text share its step in proportion to their number.
        vectors[bucket] -= pace * len(bucket) * share[:, None] * back
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32)


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                id_col: str = "doc_id") -> np.ndarray:
    """Train on the labelled texts given; rows with a null text or a label
    other than 0 and 1 are left out.  Bound the rows with ``sample_labels``."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    sample = rows.toArrow().sort_by("id")
    if not sample.num_rows:
        return np.zeros(BUCKETS, np.float32)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy())


def sample_labels(labels: DataFrame, id_col: str = "doc_id", size: int = SAMPLE) -> DataFrame:
    """About ``size`` of the labelled ids, chosen by a hash of the id."""
    share = min(1.0, size / max(labels.count(), 1))
    return labels.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)


def quality_score(text: Column | str, model: np.ndarray, spark) -> Column:
    """Probability that a text is of class 1.  A null or empty text gets the
    score of the feature that all texts share."""
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        pull, odds = shipped.value, [np.zeros(0)]
        for part in W.words_of(column):
            found, first = features(part)
            odds.append(np.add.reduceat(pull[found].astype(np.float64), first[:-1]) / np.diff(first))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(odds), -500, 500))), pa.float64())

    return score(text)
