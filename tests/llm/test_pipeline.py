"""The corpus pipeline on a small folder of tables made for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import make_rows


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_each_stage_takes_effect(spark, tmp_path):
    passage = " ".join(f"question{i}" for i in range(25))
    rows = [(i, text, lang, "made", len(text or "")) for i, text, lang, _ in make_rows()]
    clean, leaked, copied = rows[0], (500, f"see {passage} now", "en", "made", 1), (501, rows[0][1], "de", "made", 1)
    spark.createDataFrame([*rows, leaked, copied], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, label) for i, *_, label in make_rows()], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    toxic = {i for i, *_, label in make_rows() if label}
    assert 500 not in found and len(toxic & set(found)) < len(toxic) / 4
    assert clean[0] in found and all(r["restored"] is not False for r in found.values())
    assert len(set(range(240)) - toxic - set(found)) <= 5
