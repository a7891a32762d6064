"""Small made-up documents for the operator tests, odd rows included."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "pa", "ru", "si", "ta") for b in ("", "n", "ro", "sti", "vek")]
SCHEMA = "doc_id long, text string, lang string, length int, shard string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, seed: int = 1):
    """120 texts: copies, near copies, repeated rows, nulls, a long text, clashing columns."""
    rng = random.Random(seed)
    rows = []
    for i in range(100):
        rows.append((i, "\n".join(sentence(rng, rng.randint(3, 40)).capitalize() for _ in range(4))))
    rows += [(100 + i, rows[i][1]) for i in range(5)]
    for i in range(5, 12):
        words = rows[i][1].split(" ")
        words[len(words) // 2] = "changed"
        rows.append((100 + i, " ".join(words)))
    rows += [(112, None), (113, ""), (114, " \n\t "), (115, "one"), (116, "x" * 5000), (117, sentence(rng, 9000))]
    rows += [rows[3], (None, "no id here at all"), (None, None)]
    return spark.createDataFrame([(a, b, None, 1, "s") for a, b in rows], SCHEMA)
