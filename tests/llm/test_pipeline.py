"""All stages of the corpus pipeline in a row, on odd rows and on none."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from contrail.llm.packing import encoder


@pytest.fixture
def result(spark, tmp_path, tokenizers):
    def run(docs):
        docs.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        return corpus_pipeline.run(spark, str(tmp_path)).collect()

    return run


def test_stages_take_effect(spark, odd_rows, result, tokenizers):
    """Each stage drops or changes what it should. The card number is made up for the test."""
    pay = "the silver fish at dawn costs what the card 4111 1111 1111 1111 can pay for at the old mill stones by the river"
    more = [(900, pay, "en"), (901, "снег лежит в лесу", None), (None, None, None)]
    docs = spark.createDataFrame([(i, text, "en", 1, "k") for i, text, _ in odd_rows] + [(*r, 1, "k") for r in more], "doc_id long, text string, lang string, row int, piece string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    rows = result(docs)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    kept = {r["doc_id"] for r in rows}
    assert 900 in kept and not kept & {901, None} and all(any(c.isalpha() for c in texts[i]) for i in kept)
    lowered = [texts[i].lower() for i in kept]
    assert len(lowered) == len(set(lowered))
    own = [i for r in sorted(rows, key=lambda r: r["piece"]) if r["doc_id"] == 900 for i in r["ids"]]
    text = encoder(f"{tokenizers}/byte_bpe_50k.tiktoken").decode(own[:-1])
    assert text != pay and len(text) == len(pay) and "4111 1111" not in text


def test_no_documents(spark, result):
    assert result(spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")) == []
