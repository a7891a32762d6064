"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from commentflow.llm.spelling import near_words, spelling_variants, word_counts


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a != b and (a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :]))


def texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 9))) for _ in range(300)]
    texts = [" ".join(words[int(300 * rng.random() ** 3)] for _ in range(400)) for _ in range(60)]
    chain = ["absent " * 5, "absente\n" * 30, "absenté," * 160, "Absentée " * 900]
    return [*texts, *chain, None, "", " ... ", texts[0], "Öl ×÷×÷×÷ " * 6]


def test_variants_equal_a_comparison_of_all_words(spark):
    own = texts()
    docs = spark.createDataFrame([(text, 7) for text in own], "text string, n int").repartition(5)
    counts = Counter()
    for text in own:
        counts.update(re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    assert dict(map(tuple, word_counts(docs).collect())) == counts

    known = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    expected = {}
    for word, n in known.items():
        others = sorted((-m, other) for other, m in known.items() if near(word, other))
        form = others[0] if others and -others[0][0] >= 5 * n else (None, None)
        expected[word] = (n, len(others), form[1], form[0] and -form[0])
    rows = spelling_variants(word_counts(docs)).collect()
    assert len(rows) == len(known) > 200
    assert {r.word: (r.n, r.n_near, r.form, r.form_n) for r in rows} == expected
    for row in rows:
        root = row.word
        while expected[root][2]:
            root = expected[root][2]
        assert row.root == root
    assert any(r.form and r.form != r.root for r in rows)


def test_empty_corpus_and_no_double_pairs(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants(word_counts(docs)).count() == 0
    pairs = near_words(spark.createDataFrame([("aab", 1), ("ab", 2), ("bb", 3)], "word string, n long"))
    assert sorted(map(tuple, pairs.collect())) == [
        ("aab", "ab", 2), ("ab", "aab", 1), ("ab", "bb", 3), ("bb", "ab", 2)
    ]
