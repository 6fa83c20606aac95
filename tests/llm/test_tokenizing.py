import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotaflow.llm import bpe, unigram
from quotaflow.llm.slices import in_slices

TEXTS = [None, "", " ", "Hello  world's\n\n end ", "<|endoftext|>a<|endoftext|> b", "x" * 20_000, "=-" * 3_000, " " * 500 + "\n" * 9,
         "ñandú €5 😀 क्षि 12³", "a\x00b\x85c d"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def random_texts(n):
    rng = random.Random(3)
    letters = "abcdeéß  \n\t'!=-012€😀theing"
    return ["".join(rng.choices(letters, k=rng.randint(0, 200))) for _ in range(n)]


def test_ids_equal_those_of_the_tokenizers_library(folder):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(folder, "byte_bpe_50k.json")
    theirs, ours = tokenizers.Tokenizer.from_file(path), bpe.PackedIds(bpe.Vocabulary(path))
    texts = [t or "" for t in TEXTS] + random_texts(2_000)
    for text, expected in zip(texts, theirs.encode_batch(texts, add_special_tokens=False)):
        packed = ours.encode(text)
        assert np.frombuffer(packed, dtype="<u4").tolist() == expected.ids
        assert ours.vocabulary.decode(packed) == theirs.decode(expected.ids, skip_special_tokens=False)


def test_tables_round_trip_with_nulls_repeats_and_clashing_columns(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string, decoded string")
    rows = bpe.tokenize(docs, path).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        assert row["decoded"] == (TEXTS + TEXTS)[row["doc_id"]] or (row["text"] is None and row["decoded"] == "")
        assert row["n_tokens"] == len(row["token_ids"]) // 4
    assert bpe.tokenize(docs.limit(0), path).count() == 0


def plain_count(text, scores):
    total = 0
    for piece in unigram.PRE_TOKEN.findall(text):
        data = piece.encode()
        best = [(0.0, 0)]
        for end in range(1, len(data) + 1):
            best.append(min((best[start][0] - scores[data[start:end]], best[start][1] + 1)
                            for start in range(max(0, end - 130), end) if data[start:end] in scores))
        total += best[-1][1]
    return total


def test_token_counts_equal_a_plain_search(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    scores = unigram.rank_scores(path)
    texts = [t for t in TEXTS if t is None or len(t) < 1_000] + random_texts(60)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in docs.withColumn("n", unigram.token_count(F.col("text"), path)).collect():
        assert row["n"] == plain_count(row["text"] or "", scores)


def test_decoding_needs_no_merges_and_texts_are_handled_a_few_at_a_time(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    token_texts, vocabulary = bpe.TokenTexts(path), bpe.Vocabulary(path)
    assert not hasattr(token_texts, "merge_rank")
    packed = bpe.PackedIds(vocabulary).encode("Two  words €5")
    assert token_texts.decode(packed) == vocabulary.decode(packed) == "Two  words €5"
    slices = list(in_slices(iter([pa.array(["a"] * 600), pa.array([], pa.string()), pa.array(["b"])])))
    assert [len(s) for s in slices] == [256, 256, 88, 1]
