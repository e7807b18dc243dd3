"""Spelling variants against a comparison of all words, on texts made up here."""

import random
import re
from collections import Counter

from waterbalance.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit(a, b):
    """Whether one insertion, deletion or replacement turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 2 * counts[word]:
            form[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows)


def found(spark, texts):
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)
    return sorted(map(tuple, spelling.spelling_variants(docs).collect()))


def misspellings(seed):
    """Texts of words with random letters left out, added or replaced."""
    draw = random.Random(seed)
    words = ["station", "Orchard", "évaporation", "überlauf", "aaaaa", "irrigation", "x" * 3000]
    texts = []
    for _ in range(400):
        word = draw.choice(words)
        for _ in range(draw.choice((0, 0, 1, 1, 2))):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(("", "a", "é", "t", "ta")) + word[at + draw.randrange(2):]
        texts.append(f"{word}, " * draw.randrange(1, 9))
    return texts + [None, "", " 12 34 ", "tiny tiny tiny", "twice twice", "÷×÷×÷ ÷×÷×÷ ÷×÷×÷"]


def test_variants_match_all_pairs(spark):
    texts = misspellings(1)
    assert found(spark, texts) == expected(texts)


def test_small_parts_of_the_trie_give_the_same(spark, monkeypatch):
    for name, value in (("WORDS_PER_PART", 4), ("LOOKUPS", 3), ("FRONTIER", 5), ("LEAF", 1)):
        monkeypatch.setattr(spelling, name, value)
    texts = misspellings(2)[::2]
    assert found(spark, texts) == expected(texts)


def test_no_words(spark):
    assert found(spark, []) == found(spark, [None, "", "a b c"]) == []
