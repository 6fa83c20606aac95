import random

import numpy as np
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from quotaflow.llm import bpe, secret_scan
from quotaflow.llm.queries import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, docs, labels):
    frame = spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in docs], DOCS)
    frame.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return {(r["doc_id"], r["text"]) for r in frame.collect()}


def test_every_stage_takes_effect(spark, tmp_path):
    """Texts and the password are made up for the test."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(2, 9))) for _ in range(900)]

    def prose():
        return " ".join(" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(8))

    good, bad = [prose() for _ in range(300)], [" ".join(rng.choices(["$$", "!!!", "CLICK", "@@", "BUY", "##", "~~"], k=80)) for _ in range(150)]
    docs = [(i, t, "big" if i % 3 else "small") for i, t in enumerate(good + bad)]
    docs += [(1_000 + i, good[i], "big") for i in range(40)]
    docs += [(2_000, good[60].replace(". ", f'. The password = "hunter7{good[60][:3]}xyz" and ', 1), "big"), (5, good[5], "small"), (5, prose(), "big")]
    docs += [(3_000, None, None), (3_001, "", "big"), (None, prose(), "big")]
    write_tables(spark, tmp_path, docs, [(i, int(i < 300), 0) for i in range(450)])
    rows, stages = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, rows = rows, stage(spark, rows, str(tmp_path)).checkpoint()
        stages[name] = before, rows
        assert rows.columns[:5] == corpus_pipeline.COLUMNS
    texts = {name: [(r["doc_id"], r["text"]) for r in after.collect()] for name, (_, after) in stages.items()}
    kept = {t for _, t in texts["quality classifier"]}
    assert len(kept & set(good)) > 290 and not kept & set(bad)
    distinct = texts["SimHash near-dedup"]
    assert {t for _, t in distinct} == kept and len(distinct) == len(kept)
    masked = {t for _, t in texts["secret scans"]}
    assert len(texts["secret scans"]) == len(distinct) and len(kept - masked) == 1 and secret_scan.MASK in (masked - kept).pop()
    assert {t for _, t in texts["mixing sources to target weights"]} <= masked
    library = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    library.no_truncation()
    last = stages["BPE encoding and decoding"][1]
    assert last.count() == len(texts["mixing sources to target weights"])
    for row in last.limit(50).collect():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode(row["text"] or "", add_special_tokens=False).ids


def test_an_empty_table_runs_through(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_encoded_documents_carry_the_decoded_text(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "Two words", "en", "web", 9), (2, None, "en", "web", None), (3, "", "en", "web", 0)], DOCS)
    encoded = corpus_pipeline.encoded_documents(spark, docs, "")
    assert {r["doc_id"]: r["text"] for r in encoded.collect()} == {1: "Two words", 2: None, 3: ""}
    # A made-up decoder shows that the text comes from the ids.
    monkeypatch.setattr(bpe, "decode_ids", lambda ids, tokenizer: F.concat(F.lit("bytes: "), F.octet_length(ids).cast("string")))
    encoded = corpus_pipeline.encoded_documents(spark, docs, "")
    assert {r["doc_id"]: r["text"] for r in encoded.collect()} == {1: f"bytes: {4 * encoded.first()['n_tokens']}", 2: None, 3: "bytes: 0"}
