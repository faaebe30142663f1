"""Extra columns come back as they were, whatever they are called."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.llm import bpe, fingerprints, licences, mixing, near_dedup, quality, repeats, scoring, secret_scan, words

def helper_names():
    """Every quoted name in the operators' code that begins with an underscore, and some others that they use."""
    code = "".join(p.read_text() for p in Path(words.__file__).parent.glob("*.py"))
    return sorted(set(re.findall(r'"(_[a-z_]+)"', code)) | {"id", "n", "part", "hash", "number", "spans", "first", "a.b", "value"})


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    texts = [" ".join(f"w{(i * j) % 97}" for j in range(1, 80)) + "." for i in range(12)] + [None, ""]
    texts += texts[:2]
    rows = spark.createDataFrame([(i, t, "en", "ab"[i % 2], None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    path = str(tmp_path_factory.mktemp("wide"))
    rows.select("*", *(F.concat(F.lit(f"{n}-"), "doc_id").alias(n) for n in helper_names())).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class Letters:
    def encode(self, text):
        return list(text.encode())


def operators(table):
    model = quality.QualityModel(np.zeros(quality.N_FEATURES), 0.0)  # every text scores 0.5
    yield "quality", quality.keep_good(table, model)
    yield "score quality", quality.score_quality(table, model)
    yield "near duplicates", near_dedup.drop_near_duplicates(table)
    yield "mix", mixing.mix_sources(table)
    yield "mixed order", mixing.in_mixed_order(table)
    yield "file positions", mixing.with_file_positions(table)
    yield "scores", scoring.score_texts(table, table)
    yield "repeats", repeats.drop_repeated_passages(table)
    yield "secrets", secret_scan.mask_secrets(table)
    yield "secret spans", secret_scan.scan_secrets(table)
    yield "fingerprints", fingerprints.fingerprint_texts(table)
    yield "licences", licences.scan_licences(table)
    yield "tokens", bpe.encode_texts(table, Letters())


def test_extra_columns_keep_their_values(table):
    names = helper_names()
    assert {"_quality", "_unnamed", "_spans", "_source", "_row", "_file"} <= set(names)
    for name, found in operators(table):
        rows = found.select("doc_id", *(F.col(f"`{n}`") for n in names)).collect()
        assert rows, name
        assert all(r[n] == f"{n}-{r.doc_id}" for r in rows for n in names), name


def test_stages_keep_extra_columns(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "Tokenizer", Letters)
    table.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Ids 12 and 13 have no words; 14 and 15 copy the first two.
    assert sorted(r.doc_id for r in rows) == list(range(14)) and sorted(r.position for r in rows) == list(range(14))
    assert all(r[n] == f"{n}-{r.doc_id}" for r in rows for n in helper_names())
