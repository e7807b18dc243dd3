"""Near-duplicate components against a comparison of all pairs, on texts made up here."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from waterbalance.llm import packed_signatures

WORDS = [a + b + c for a in "ka lo mi ru te so".split() for b in "n r st ve li".split() for c in "a e io u".split()]


def prose(draw: random.Random, length: int) -> list[str]:
    return [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(length)]


def edited(draw: random.Random, words: list[str], changes: int) -> str:
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = draw.choice(WORDS)
    return " ".join(words)


def expected(rows):
    """Size, component and whether kept, of every (id, text), by comparing all pairs."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()})
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if label[j] < label[i] and a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i], changed = label[j], True
    return sorted((i, len(s), c, i == c) for (i, _), s, c in zip(rows, sets, label))


def found(spark, rows):
    docs = spark.createDataFrame([(i, text, 0, "x") for i, text in rows], "doc_id long, text string, node int, bands string")
    return sorted(map(tuple, packed_signatures.duplicate_components(docs).collect()))


def test_components_match_all_pairs(spark):
    draw = random.Random(5)
    base, other = prose(draw, 100), prose(draw, 300)
    texts = [None, "", " \n", "One", "one", "one two", "é É", "É é", " ".join(base), " ".join(base).upper(), "a " * 500,
             "a " * 7, " ".join(prose(draw, 30_000))]
    texts += [edited(draw, base, draw.randrange(14)) for _ in range(50)]
    texts += [edited(draw, other, draw.randrange(40)) for _ in range(50)]
    draw.shuffle(texts)
    rows = [(3 * i, text) for i, text in enumerate(texts)]
    assert found(spark, rows) == expected(rows)


def test_texts_around_a_common_passage(spark, monkeypatch):
    """Buckets full of texts that share a passage are cut, and lose no near copy."""
    monkeypatch.setattr(packed_signatures, "PAIRS", 50)
    draw = random.Random(6)
    common = prose(draw, 60)
    texts = [common + prose(draw, 25) for _ in range(150)]
    texts = [" ".join(t) for t in texts] + [edited(draw, t, 3) for t in texts[::5]]
    rows = list(enumerate(texts))
    assert found(spark, rows) == expected(rows)


def test_repeated_rows_and_rows_without_id(spark):
    text = " ".join(prose(random.Random(7), 20))
    rows = [(4, text), (4, text), (2, text), (None, text), (None, None), (9, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = packed_signatures.duplicate_components(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id) == [
        (2, 19, 2, True), (4, 19, 2, False), (4, 19, 2, False), (9, 1, 9, True)]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)] * 2
    assert packed_signatures.duplicate_components(docs.limit(0)).collect() == []


def test_estimate_follows_similarity(spark):
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 2**63, 8000, dtype=np.uint64), rng.integers(0, 2**63, (2, 1000), dtype=np.uint64)
    low = packed_signatures.pack(packed_signatures.minima([np.union1d(shared, own[0]), np.union1d(shared, own[1])]))
    estimate = packed_signatures.estimated_similarity(F.col("a"), F.col("b"))
    row = spark.createDataFrame([(low[0].tolist(), low[1].tolist())], "a array<long>, b array<long>").select(estimate).first()
    assert row[0] == pytest.approx(0.8, abs=0.15)
    assert packed_signatures.lowest_estimate(0.8) < 0.65


def test_every_link_of_a_crowded_group_counts(spark, monkeypatch):
    """Texts that share a passage, each with one copy just similar enough: none
    is lost however small the parts are in which the group is compared."""
    monkeypatch.setattr(packed_signatures, "PAIRS", 100)
    draw = random.Random(8)
    common = prose(draw, 88)
    rows = []
    for i in range(300):
        own = prose(draw, 12)
        rows += [(2 * i, " ".join(common + own)), (2 * i + 1, " ".join(common + prose(draw, 10) + own[10:]))]
    assert found(spark, rows) == expected(rows)
