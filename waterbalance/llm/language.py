"""Languages of texts that may mix several.

Each known language has a likelihood for every word: the product of its byte
n-gram probabilities.  A text is a mixture of languages; expectation
maximisation estimates their proportions from the word likelihoods.  Of the
nested sets (most frequent language, the two most frequent, ...), the one with
the best penalised likelihood is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterbalance.llm import words as W

UNDETERMINED = "und"
GRAM = 4                    # bytes of an n-gram
BUCKETS = 1 << 16           # n-grams are hashed into so many counters
SAMPLE_PER_LANGUAGE = 1500  # labelled texts, about, that the n-gram counts use
ROUNDS = 8                  # of expectation maximisation

# ASCII letters in lower case and everything beyond ASCII belong to words.
_LETTERS = W.byte_table(bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower_ascii=True)


@dataclass
class LanguageModel:
    names: list[str]
    log_likelihood: np.ndarray  # float32, BUCKETS x languages


def gram_codes(part: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Counter of the n-gram around every byte, and whether the byte is part
    of a word.  N-grams end with the word."""
    mapped = _LETTERS[part.data].astype(np.uint32)
    inside = mapped != 0
    before = np.append(np.zeros(1, np.uint32), mapped)[:-1]
    before[part.text_start[:-1][np.diff(part.text_start) > 0]] = 0
    code, open_ = (before << np.uint32(8)) | mapped, inside.copy()
    for following in part.following(GRAM - 2):
        following = _LETTERS[following].astype(np.uint32) * (following != 0)
        open_ &= following != 0
        code = (code << np.uint32(8)) | np.where(open_, following, np.uint32(0))
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16), inside


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Count n-grams in a sample of labelled texts.

    About ``per_language`` texts of each language are used, chosen by a hash
    of the text; rows without text or language are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    totals = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(totals)
    counts = np.full((BUCKETS, max(len(names), 1)), 0.1)
    if names:
        share = F.create_map(*[F.lit(x) for name in names
                               for x in (name, min(1.0, per_language / totals[name]))])
        chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
        sample = chosen.toArrow()
        for at, name in enumerate(names):
            texts = sample.filter(pa.compute.equal(sample["lang"], name))["text"]
            for chunk in texts.chunks:
                for part in W.words_of(chunk, _LETTERS):
                    code, inside = gram_codes(part)
                    counts[:, at] += np.bincount(code[inside], minlength=BUCKETS)
    # N-grams overlap, so each byte is counted GRAM times: temper accordingly.
    return LanguageModel(names, (np.log(counts / counts.sum(0)) / GRAM).astype(np.float32))


def _expand(proportion: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(proportion, sizes, axis=0)


def mixtures(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray,
             rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation for many texts at once: language proportions
    and log likelihood of each text.  ``likelihood`` has a row for each word,
    ``allowed`` masks the languages of each text."""
    sizes = np.diff(first)
    proportion = allowed / allowed.sum(1, keepdims=True)
    for _ in range(rounds):
        share = likelihood * _expand(proportion, sizes)
        share /= share.sum(1, keepdims=True)
        proportion = np.add.reduceat(share, first[:-1], axis=0) / sizes[:, None]
    total = np.log((likelihood * _expand(proportion, sizes)).sum(1))
    return proportion, np.add.reduceat(total, first[:-1])


def detect(model: LanguageModel, part: W.Words) -> np.ndarray:
    """Language proportions of each text: texts x languages, zero outside the
    selected set; a text without words has zeros only."""
    out = np.zeros((part.texts, len(model.names)))
    sizes = np.diff(part.first)
    full = np.flatnonzero(sizes)
    if not len(full) or not model.names:
        return out
    code, inside = gram_codes(part)
    by_byte = model.log_likelihood[code]
    by_byte[~inside] = 0
    word = np.add.reduceat(by_byte, part.start, axis=0).astype(np.float64)
    top = word.max(1, keepdims=True)
    likelihood = np.exp(np.maximum(word - top, -50))
    first = np.append(part.first[:-1][full], part.first[-1])
    single = np.add.reduceat(np.log(likelihood), first[:-1], axis=0)
    best = single.max(1)
    chosen = np.zeros((len(full), len(model.names)))
    chosen[np.arange(len(full)), single.argmax(1)] = 1
    if len(model.names) > 1:
        mixed, reached = mixtures(likelihood, first, np.ones_like(chosen))
        penalty = np.log(sizes[full]) + 2  # for each language beyond the first
        rank = np.argsort(np.argsort(-mixed, axis=1), axis=1)
        best_value = best.copy()
        for count in range(2, len(model.names) + 1):
            # No set can explain a text better than all languages together do.
            open_ = np.flatnonzero(reached - penalty * (count - 1) > best_value)
            if not len(open_):
                break
            pieces = [np.arange(first[i], first[i + 1]) for i in open_]
            own = np.concatenate([[0], np.cumsum(sizes[full][open_])])
            proportion, value = mixtures(likelihood[np.concatenate(pieces)], own, (rank[open_] < count) * 1.0)
            better = value - penalty[open_] * (count - 1) > best_value[open_]
            chosen[open_[better]] = proportion[better]
            best_value[open_[better]] = (value - penalty[open_] * (count - 1))[better]
    out[full] = chosen
    return out


def languages(text: Column | str, model: LanguageModel, spark) -> Column:
    """Struct column: ``lang``, the language with the largest share of the
    text's words, ``share`` (0 to 1), and ``mixture``, every selected language
    with its share, largest first.

    A text that is null or has no letter is ``und`` with share 0.  Equal shares
    go to the language whose name sorts first.
    """
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<lang:string,share:double>>")
    def mixture(column: pa.Array) -> pa.Array:
        known, rows = shipped.value, []
        for part in W.words_of(column, _LETTERS):
            for shares in detect(known, part):
                order = np.argsort(-shares, kind="stable")
                rows.append([{"lang": known.names[i], "share": min(float(shares[i]), 1.0)}
                             for i in order if shares[i] > 0])
        return pa.array(rows, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))

    text = F.col(text) if isinstance(text, str) else text
    found = mixture(text)
    known = text.rlike(r"\p{L}") & (F.size(found) > 0)
    return F.struct(F.when(known, found[0]["lang"]).otherwise(UNDETERMINED).alias("lang"),
                    F.when(known, found[0]["share"]).otherwise(0.0).alias("share"),
                    F.when(known, found).otherwise(F.array()).alias("mixture"))


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows whose text has an identified language, columns unchanged.  A
    model without languages identifies none: then every text with a letter
    stays."""
    if not model.names:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), languages(F.col(text_col), model, docs.sparkSession).alias("l"))
    return found.where(F.col("l.lang") != UNDETERMINED).select("row.*")
