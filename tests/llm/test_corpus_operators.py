"""The corpus operators against plain Python versions, on small and odd rows."""

from __future__ import annotations

import os
import re
import time
import weakref
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import SCHEMA, documents, sentence
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from commentflow.llm import (
    decontamination,
    katz,
    line_dedup,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
    sharding,
    toxicity,
    training_order,
)
from commentflow.llm.components import connected_components
from commentflow.llm.queries import tokenizer_definition, training_sequences
from commentflow.llm.tokens import WordTokenizer, word_tokenizer
from commentflow.session import checkpoint_root


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return docs.collect()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_text_statistics(docs, rows, no_docs):
    def plain(text):
        own = words(text)
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(repeated)

    found = quality_rules.quality_rules(docs, docs.where("doc_id < 50"))
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in found.collect())
    assert got == Counter((r.doc_id, *plain(r.text)) for r in rows)
    assert quality_rules.quality_rules(no_docs, no_docs).count() == 0


def test_likelihood_ratios_count_all_trusted_texts(docs, rows):
    def counts(texts):
        n = Counter()
        for own in map(words, texts):
            n.update(own)
            n.update(zip(own, own[1:], strict=False))
        return n

    buckets = 1 << 16  # few of the words and pairs share a bucket
    got = quality_rules.bucket_log_ratios(docs, docs.where("doc_id < 50"), buckets)
    raw = counts(r.text for r in rows)
    kept = counts(r.text for r in rows if r.doc_id is not None and r.doc_id < 50)
    level = np.log((raw.total() + buckets) / (kept.total() + buckets))
    expected = Counter(round(float(np.log((kept[x] + 1) / (raw[x] + 1)) + level), 3) for x in raw)
    found = Counter(round(x, 3) for x in got)
    assert sum((expected & found).values()) > 0.85 * len(raw)


def test_texts_stay_in_place_when_the_trusted_ones_are_chosen(spark, docs, rows):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, -1)  # as with more trusted ids than Spark sends by itself
    try:
        chosen = quality_rules.trusted_texts(docs, docs.where("doc_id < 50"))
        plan = chosen._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    expected = Counter((r.doc_id, r.text) for r in rows if r.doc_id is not None and r.doc_id < 50)
    assert Counter(map(tuple, chosen.collect())) == expected


def test_line_dedup_equals_all_comparisons(docs, rows, no_docs):
    lines = {}
    for row in rows:
        if row.doc_id is not None:
            for i, line in enumerate((row.text or "").lower().split("\n")):
                if words(line):
                    lines[row.doc_id, i] = set(words(line))
    order = sorted(lines)
    expected = {
        b for j, b in enumerate(order) for a in order[:j]
        if 100 * len(lines[a] & lines[b]) >= 80 * len(lines[a] | lines[b])
    }
    assert any(len(lines[x]) < 5 for x in expected)
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == expected
    cleaned = line_dedup.without_repeated_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(rows)
    kept = {r.doc_id: r.text for r in cleaned.collect()}
    assert kept[112] is None and kept[0] == rows[0].text and kept[100] != rows[0].text
    assert line_dedup.repeated_lines(no_docs).count() == 0


def test_line_links_are_those_of_all_comparisons(docs, rows, no_docs):
    sets = defaultdict(list)
    for row in rows:
        if row.doc_id is not None:
            for i, line in enumerate((row.text or "").lower().split("\n")):
                if words(line):
                    sets[frozenset(words(line))].append((row.doc_id, i))
    expected = set()
    for own, places in sets.items():
        near = [
            min(other) for x, other in sets.items()
            if x != own and 100 * len(x & own) >= 80 * len(x | own)
        ]
        first = min(places)
        later = any(other < first for other in near)
        expected |= {(*at, *first, len(near), later or at != first) for at in places}
    assert any(row[4] for row in expected)
    got = [tuple(r) for r in line_dedup.line_links(docs).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert line_dedup.line_links(no_docs).count() == 0


def test_shards_are_even_and_keep_groups(docs, rows, no_docs):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    got = sharding.range_shards(docs, F.xxhash64("text"), size, 3).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for row in got:
        slots[row[-2]].append(row.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.range_shards(no_docs, F.col("doc_id"), F.lit(1), 3).count() == 0


def test_one_hot_key_fills_no_shard(spark):
    one_key = spark.range(3000).selectExpr("id", "7 AS k", "id % 10 AS size")
    got = sharding.range_shards(one_key, F.col("k"), F.col("size"), 5)
    totals = [r[0] for r in got.groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert len(totals) == 5 and max(totals) - min(totals) <= 20


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_comparisons(docs, rows, no_docs, size, percent):
    sets = {}
    for row in rows:
        own = words((row.text or "").lower())
        sets[row.doc_id] = {tuple(own[i : i + size]) for i in range(max(len(own) - size + 1, min(len(own), 1)))}
    ids = sorted(i for i in sets if i is not None)
    group = {i: i for i in ids}
    for b in ids:
        for a in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_dedup.near_duplicate_groups(docs, size, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        i: (len(sets[i]), group[i]) for i in ids
    }
    assert near_dedup.near_duplicate_groups(no_docs).count() == 0


def test_a_large_group_is_compared_block_by_block(docs, monkeypatch):
    whole = {tuple(r) for r in near_dedup.near_duplicate_groups(docs, 3, 85).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 2)
    assert {tuple(r) for r in near_dedup.near_duplicate_groups(docs, 3, 85).collect()} == whole


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2**63, 1100, dtype=np.uint64)
    pair = np.concatenate([x[:1000], x[100:]])
    least = near_dedup.signatures(pair, np.array([0, 1000, 2000]))
    assert abs((least[0] == least[1]).mean() - 900 / 1100) < 0.1


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (7, 7), (None, 3)], "a long, b long")
    assert dict(connected_components(edges).collect()) == dict.fromkeys(range(21), 0) | {40: 40, 50: 40}


def test_window_plan_is_best_fit_decreasing():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = rng.integers(1, 33, rng.integers(0, 60)).tolist()
        left: list[int] = []
        for n in sorted(lengths, reverse=True):
            fits = [(room, i) for i, room in enumerate(left) if room >= n]
            if fits:
                left[min(fits)[1]] -= n
            else:
                left.append(32 - n)
        used: Counter = Counter()
        for n, first, last, sequence, per, _ in packing.plan_windows(Counter(lengths), 32):
            for rank in range(first, last + 1):
                used[sequence + (rank - first) // per] += n
        assert sorted(32 - n for n in used.values()) == sorted(left)


def test_a_large_vocabulary_is_encoded_once_and_a_few_words_at_a_time():
    encoder = WordTokenizer(tokenizer_definition())
    encode, sizes = encoder._tokenizer.encode_batch_fast, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return encode(texts, **options)

    encoder._tokenizer = Counting()
    texts = pa.array([" ".join(f"w{i}" for i in range(k, k + 50_000)) for k in range(0, 250_000, 50_000)])
    once, again = ([ids.tolist() for _, ids, _ in encoder.encode(texts)] for _ in range(2))
    assert once == again
    assert sum(sizes) == 250_000
    assert max(sizes) < 10_000


def test_a_tokenizer_is_kept_for_the_next_task_but_not_for_long():
    definition = tokenizer_definition()
    with word_tokenizer(definition) as encoder:
        first = weakref.ref(encoder)
    with word_tokenizer(definition, keep_seconds=0.1) as encoder:
        assert encoder is first()
    del encoder
    deadline = time.monotonic() + 20
    while first() and time.monotonic() < deadline:
        time.sleep(0.05)
    assert first() is None


def test_packed_windows_hold_every_token_once(docs, rows, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = packing.pack(packing.token_pieces(docs, tokenizer_definition(), 64), 64).collect()
    expected = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (1,)) for r in rows)
    parts = defaultdict(dict)
    for p in packed:
        parts[p.doc_id].setdefault(p.start, []).append(tuple(np.frombuffer(p.ids, "<u4").tolist()))
    for (doc_id, ids), n in expected.items():
        if doc_id is not None:
            assert sum((parts[doc_id][s][0] for s in sorted(parts[doc_id])), ()) == ids
            assert all(len(x) == n for x in parts[doc_id].values())
    windows = defaultdict(list)
    for p in packed:
        windows[p.sequence_id].append((p.offset, p.length))
    for pieces in windows.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(packing.token_pieces(no_docs, tokenizer_definition())).count() == 0


def test_training_order_round_trip(docs, no_docs, tmp_path):
    for n in (1, 2, 7, 100):
        assert sorted(training_order.feistel_slots(np.arange(n), n, 5)) == list(range(n))
    sequences = training_order.training_sequences(docs, tokenizer_definition(), 9, 32, 50)
    training_order.write_shards(sequences, str(tmp_path / "shards"))
    rows = sequences.orderBy("sequence").collect()
    stream = b"".join(r.ids for r in rows)
    pieces = b"".join(r.ids for r in packing.token_pieces(docs, tokenizer_definition()).collect())
    assert stream.startswith(pieces) and len(stream) - len(pieces) < 32 * 4
    for row in rows:
        (file,) = Path(tmp_path, "shards", f"shard={row.shard}").glob("part*")
        with file.open("rb") as shard:
            shard.seek(row.record * (32 * 4 + 1))
            assert shard.read(32 * 4 + 1) == row.ids + b"\n"
    assert training_order.training_sequences(no_docs, tokenizer_definition()).count() == 0


def test_the_training_order_is_written_and_read_back(spark, docs, no_docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    folder = Path(checkpoint_root(spark).removeprefix("file:"), "commentflow")
    before = set(folder.glob("shards-*"))
    got = training_sequences(spark, str(tmp_path)).collect()
    (written,) = set(folder.glob("shards-*")) - before
    assert sum(x.stat().st_size for x in written.glob("shard=*/part*")) == len(got) * (2048 * 2 + 1)
    stored = spark.read.parquet(str(tmp_path / "documents.parquet"))
    plain = training_order.training_sequences(stored, tokenizer_definition(), id_bytes=2).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, plain))
    no_docs.write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert training_sequences(spark, str(tmp_path / "none")).count() == 0


def test_backoff_probabilities_sum_to_one(spark, no_docs):
    train = [(0, "a b a b c"), (1, "a b c c"), (2, "b a")]
    # A pair's probability is the difference of two scores that share their start.
    probes = [(10 + i, x) for i, x in enumerate(["a", "b", "c", "new"])]
    rows = spark.createDataFrame(train + probes + [(20, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in katz.score_texts(rows, F.col("doc_id") < 5).collect()}
    assert got[10].train_tokens == 14 and got[13].n_known == 1 and got[20].n_tokens == 1
    tokens, counts = np.unique(list("ababc.abcc.ba."), return_counts=True)
    known = katz.Vocabulary(np.arange(1, len(tokens) + 1, dtype=np.uint64), counts, 14, 4)
    assert known.p.sum() == pytest.approx(1)
    pair = np.array([1 << 20 | 2, 1 << 20 | 3, 2 << 20 | 1], np.uint64)
    n = np.array([3, 1, 2])
    factor = katz.discounts(np.array([0, 1, 1, 1, 0, 0, 0], float))
    context, sums = katz._context_sums(pair, n, known)
    scale = 10 ** katz._backoff(known.count[context], sums, factor)
    seen = factor[3] * 3 / (known.count[1] + 0.5) + factor[1] / (known.count[1] + 0.5)
    assert seen + scale[0] * (1 - known.p[2] - known.p[3]) == pytest.approx(1)
    assert katz.score_texts(no_docs, F.lit(True)).count() == 0


@pytest.mark.parametrize("coded", [1_000_000, 6, 0])
def test_backoff_counts_the_pairs_of_all_words(docs, rows, monkeypatch, coded):
    monkeypatch.setattr(katz, "CODED_WORDS", coded)
    tokens = {r.doc_id: [".", *words((r.text or "").lower()), "."] for r in rows}
    train = [tokens[r.doc_id] for r in rows if r.doc_id is not None and r.doc_id % 3]
    single = Counter(w for x in train for w in x[1:])
    pairs = Counter(p for x in train for p in zip(x, x[1:], strict=False))
    factor = katz.discounts(np.array([sum(n == r for n in pairs.values()) for r in range(8)], float))
    scale = single.total() + 0.5 * (len(single) + 1)
    left, unseen = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)
    for (a, b), n in pairs.items():
        left[a] -= factor[min(n, 6)] * n / (single[a] + 0.5)
        unseen[a] -= (single[b] + 0.5) / scale

    def log_p(a, b):
        if pairs[a, b]:
            return np.log10(factor[min(pairs[a, b], 6)] * pairs[a, b] / (single[a] + 0.5))
        return np.log10(left[a] / unseen[a] * (single[b] + 0.5) / scale)

    for r in katz.score_texts(docs, F.col("doc_id") % 3 > 0).where("doc_id IS NOT NULL").collect():
        own = tokens[r.doc_id]
        assert r.n_known == sum(single[w] > 0 for w in own[1:])
        assert r.base_score == pytest.approx(sum(np.log10((single[w] + 0.5) / scale) for w in own[1:]))
        assert r.score == pytest.approx(sum(log_p(a, b) for a, b in zip(own, own[1:], strict=False)))


def test_quality_trees_learn_and_take_odd_texts(docs, rows):
    labels = docs.selectExpr("doc_id", "IF(length(text) > 300, 1, 0) AS quality")
    model = quality_model.train_quality_model(docs, labels)
    got = docs.select("text", quality_model.quality_score(model).alias("score")).collect()
    right = [(r.score > 0.5) == (len(r.text) > 300) for r in got if r.text]
    assert np.mean(right) > 0.9 and all(0 <= r.score <= 1 for r in got)
    nothing = quality_model.train_quality_model(docs, labels.limit(0))
    assert docs.select(quality_model.quality_score(nothing)).first()[0] == 0.5


def test_toxicity_tolerates_inserted_characters(spark):
    import random

    rng = random.Random(4)  # made-up insults: "grumzel" and "blorfic"
    rows = [(i, sentence(rng, 12) + (f" {rng.choice(['grumzel', 'blorfic'])}" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "IF(doc_id % 4 = 0, 1, 0) AS toxic").where("doc_id < 400")
    model = toxicity.train_toxicity_model(docs, labels)
    score = model.score(pa.array(["you grumzel", "you grumz-el there", "xxblorficxx", sentence(rng, 12), "", None]))
    assert (score[:3] > 0.3).all() and (score[3:] < 0.3).all()
    assert (toxicity.train_toxicity_model(docs, labels.limit(0)).score(pa.array(["a"])) == 0.5).all()


def test_reworded_questions_are_found():
    question = "Anna has 5 apples and Anna gives 3 kg to the poor man Ben today."
    benchmark = decontamination.Benchmark([7, 8], [question, None])
    texts = [
        "He said Zoe has 12.5 apples and Zoe gives 40 miles to the poor man Tom today",
        "they say Zoe has 5 apples and Max gives 5 kg to Zoe",  # other values repeat
        question.upper(),
        None,
        "",
    ]
    found = [[m["item_id"] for m in x] for x in benchmark.find(pa.array(texts)).to_pylist()]
    assert found[0] == [7] and found[1] == [] and found[3:] == [[], []]
    assert found[2] == [7] and benchmark.find(pa.array([question.lower()])).to_pylist()[0][0]["item_id"] == 7


def test_every_question_with_a_word_finds_itself():
    questions = ["Who wrote Hamlet?", "What is 12 + 30 * 4 - 7?", "1 2 3 4 5 6 7 8 9 10", "Why?", "", None, "Anna and Ben"]
    benchmark = decontamination.Benchmark(list(range(7)), questions)
    found = [[m["item_id"] for m in x] for x in benchmark.find(pa.array(questions)).to_pylist()]
    assert found == [[0], [1], [2], [3], [], [], [6]]
    texts = ["we ask: who wrote Hamlet, and when", "why not", "What is 12 + 30 * 4 - 8?", "who wrote Faust?"]
    assert [[m["item_id"] for m in x] for x in benchmark.find(pa.array(texts)).to_pylist()] == [[0], [], [], []]


def test_benchmark_column_takes_empty_tables(spark, docs, no_docs):
    questions = spark.createDataFrame([(3, "Who wrote Hamlet?"), (None, None)], "item_id long, text string")
    assert no_docs.select(decontamination.benchmark_matches(questions)).count() == 0
    nothing = decontamination.benchmark_matches(questions.limit(0)).alias("found")
    assert docs.select(nothing).where(F.size("found") > 0).count() == 0


def test_a_changed_name_may_begin_a_sentence():
    benchmark = decontamination.Benchmark([7], ["Now Anna buys red apples. Anna eats two of them at home today."])
    text = "Tom sleeps. Zoe eats two of them at home today. Later we saw Zoe again."
    assert [m["item_id"] for m in benchmark.find(pa.array([text])).to_pylist()[0]] == [7]
