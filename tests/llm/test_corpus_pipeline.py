"""The whole corpus pipeline on small, odd and empty tables."""

from __future__ import annotations

import os

import numpy as np
from corpus_rows import documents
from tokenizers import Tokenizer

import corpus_pipeline


def _write_tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    # Made-up labels: texts of one word or none are bad.
    docs.selectExpr("doc_id", "IF(length(text) > 20, 1, 0) AS quality").write.parquet(f"{folder}/labels.parquet")
    question = docs.where("doc_id = 20").selectExpr("1L AS item_id", "text")
    question.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect_and_the_windows_hold_the_tokens(spark, tmp_path):
    folder = str(tmp_path)
    _write_tables(spark, folder, documents(spark))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if name != "packing":
            assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 115 not in kept["quality classifier"] and {0, 20, 100} <= kept["quality classifier"]
    assert kept["line dedup"] == kept["quality classifier"]
    assert 0 in kept["near-duplicate dedup"]
    assert 20 in kept["near-duplicate dedup"] and 20 not in kept["benchmark decontamination"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = before.where("doc_id = 0").first().text
    pieces = docs.where("doc_id = 0").orderBy("start").collect()
    ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
    assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_empty_tables_give_no_windows(spark, tmp_path):
    _write_tables(spark, str(tmp_path), documents(spark).limit(0))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
