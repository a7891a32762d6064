"""Runs of repeated words against a search of all periods, on small and odd texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from commentflow.llm.periodic_runs import periodic_runs
from commentflow.llm.queries import run_digests

SCHEMA = "doc_id long, text string, runs string, start int"


def plain(text):
    """All runs, found period by period, and the words outside their later periods."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, dropped = [], set()
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            known = any(start == i and old == length for start, old, _ in runs)
            if j > i and length >= max(6, 4 * period) and not known:
                runs.append((i, length, period))
                dropped |= set(range(i + period, j + period))
            i = j + 1
    kept = " ".join(word for i, word in enumerate(words) if i not in dropped)
    return sorted(runs, key=lambda run: (run[0], run[2])), kept


def texts():
    rng = random.Random(11)
    made = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a b " * 3, "a b " * 4, "é b " * 9]
    for _ in range(400):
        letters = "abcdefghé"[: rng.choice([1, 2, 3, 9])]
        words = []
        while len(words) < rng.randint(0, 140):
            part = [rng.choice(letters) for _ in range(rng.randint(1, 20))]
            words += (part * 9)[: rng.randint(1, 8 * len(part))] if rng.random() < 0.5 else part
        made.append(rng.choice([" ", "\n", " \t "]).join(words))
    return made + [made[20], "w " * 70_000, " ".join(f"w{i % 5000}" for i in range(60_000))]


def test_runs_equal_a_search_of_all_periods(spark):
    own = texts()
    docs = spark.createDataFrame([(i, text, "own", 1) for i, text in enumerate(own)], SCHEMA)
    rows = docs.select("doc_id", periodic_runs().alias("found")).collect()
    assert len(rows) == len(own)
    for row in rows:
        got = [tuple(run) for run in row.found.runs], row.found.collapsed
        if row.doc_id < len(own) - 2:
            assert got == plain(own[row.doc_id])
    long = {row.doc_id: row.found for row in rows if row.doc_id >= len(own) - 2}
    assert [tuple(run) for found in long.values() for run in found.runs] == [(0, 70_000, 1), (0, 60_000, 5000)]


def test_digests_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "b a a a a a a a b b b b b b b", "x", 1), (2, None, None, None)], SCHEMA)
    first, second = run_digests(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 1, 7, 1, 7000)
    assert tuple(second)[1:6] == (0, None, None, None, None)
    assert second.collapsed_sha256 == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
    assert run_digests(docs.limit(0)).count() == 0
