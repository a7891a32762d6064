"""Removal of repeated passages against a count of every window, on small and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from commentflow.llm.suffix_dedup import without_repeated_passages

SCHEMA = "doc_id long, text string, spans string, mark int"


def plain(texts, length):
    """For each text the bytes outside all windows that begin twice or more, and the spans."""
    own = [(text or "").encode() for text in texts]
    often = Counter(text[i : i + length] for text in own for i in range(len(text) - length + 1))
    results = []
    for text in own:
        covered = [False] * len(text)
        end = 0
        for i in range(len(text) - length + 1):
            if often[text[i : i + length]] > 1:
                for k in range(max(i, end), i + length):
                    covered[k] = True
                end = i + length
        spans = [i for i, own in enumerate(covered) if own and (i == 0 or not covered[i - 1])]
        results.append((bytes(b for b, own in zip(text, covered, strict=True) if not own), len(spans)))
    return results


def texts(length):
    rng = random.Random(length)

    def made(n):
        return "".join(rng.choice("abcdeé ") for _ in range(n))

    shared = [made(rng.randint(length - 30, 2 * length)) for _ in range(6)]
    own = [made(rng.randint(0, 900)) + rng.choice(shared) + made(rng.randint(0, 900)) for _ in range(60)]
    own += [text[:n] + "#" + text[n:] for text in own[:12] for n in [rng.randint(0, len(text))]]
    own += [None, "", "short", "a" * (length - 1), "a" * length, "b" * 3 * length, own[0], shared[0] + shared[0]]
    # Longer than a part, with a passage across the cut.
    long = made((1 << 20) + 700)
    return [*own, long, made(50) + long[(1 << 20) - 600 : (1 << 20) + 600]]


@pytest.mark.parametrize("length", [400, 300])
def test_rest_equals_a_count_of_all_windows(spark, length):
    own = texts(length)
    rows = [(i, text, "own", 1) for i, text in enumerate(own)] + [(None, "n" + own[3], None, 1)]
    docs = spark.createDataFrame([*rows, rows[5], rows[5]], SCHEMA).repartition(5)
    expected = Counter()
    everything = [*own, "n" + own[3], own[5], own[5]]
    for number, (rest, spans) in enumerate(plain(everything, length)):
        doc_id = number if number < len(own) else None if number == len(own) else 5
        expected[doc_id, rest, spans, len((everything[number] or "").encode()) - len(rest)] += 1
    got = without_repeated_passages(docs, length).collect()
    assert Counter((r.doc_id, bytes(r.rest), len(r.spans), sum(s.length for s in r.spans)) for r in got) == expected
    assert any(rest and spans for _, rest, spans, _ in expected)


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
