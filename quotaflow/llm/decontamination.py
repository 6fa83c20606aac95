"""Benchmark passages in documents, found by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and a window is the set of
its shingles.  A document that contains a window contains all of its shingles, so it is
enough to join the rarest one.  Where that shingle stands in the window tells where the
window must begin and end in the document; there the words themselves are compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.checkpoints import checkpoint_root
from quotaflow.runtime import ship_package

WINDOW_WORDS, SHINGLE_WORDS = 10, 5
#: Letters, digits and everything beyond ASCII make words; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: The sieve has 2**SIEVE_BITS bits (8 MB), however many shingles the benchmark has.
SIEVE_BITS = 26
#: Rows that a task hands on at a time.
BATCH = 50_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def shingle_keys(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit key for each run of ``size`` words."""
    if len(words) < size:
        return np.zeros(0, dtype="u8")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype="u8", count=len(words))
    keys = np.full(len(words) - size + 1, size, dtype="u8")
    for at in range(size):
        keys = keys * FACTOR + hashes[at:at + len(keys)]
    return keys ^ (keys >> np.uint64(29))


def windows(benchmark: DataFrame, item: str, text: str, size: int, shingle: int) -> DataFrame:
    """Every window of every item: ``item``, ``words``, ``size`` and the ``keys`` of its shingles in order.

    An item of fewer words than ``size`` is one window, and one of fewer than ``shingle``
    words is a single shingle.  An item without words has none.
    """
    ship_package()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                words = words_of(text)
                length = min(size, len(words))
                keys, each = shingle_keys(words, min(shingle, max(length, 1))).view("i8"), length - min(shingle, length) + 1
                starts = range(len(words) - length + 1) if words else range(0)
                for first in range(0, len(starts), BATCH):
                    some = starts[first:first + BATCH]
                    yield pd.DataFrame({"item": item, "words": [b" ".join(words[i:i + length]).decode("utf-8", "replace") for i in some],
                                        "size": length, "keys": [keys[i:i + each] for i in some]})

    named = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    return named.mapInPandas(cut, "item string, words string, size int, keys array<long>")


def sieve(keys: DataFrame) -> np.ndarray:
    """A bitmap with a bit for every value of the column ``key``: what is not in it is certainly no such value."""
    bit = F.col("key").bitwiseAND(F.lit((1 << SIEVE_BITS) - 1)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toPandas()
    bits = np.zeros((1 << SIEVE_BITS) // 8, dtype=np.uint8)
    for bucket, part in zip(rows["bucket"], rows["bits"]):
        start = (bucket - 1) * len(part)
        bits[start:start + len(part)] = np.frombuffer(part, dtype=np.uint8)
    return bits


def passing(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Places of the keys that the sieve lets through."""
    at = keys & np.uint64((1 << SIEVE_BITS) - 1)
    return np.flatnonzero(bits[(at >> np.uint64(3)).astype("i8")] >> (at & np.uint64(7)).astype("u1") & 1)


def shingle_frequencies(texts: DataFrame, bits: np.ndarray, sizes: list[int]) -> DataFrame:
    """``key`` and ``n``, the number of documents that have the shingle, for those in the sieve."""
    ship_package()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text)
                for size in sizes:
                    keys = shingle_keys(words, size)
                    found.update(np.unique(keys[passing(keys, bits)]).view("i8").tolist())
                if len(found) > BATCH:
                    yield pd.DataFrame({"key": list(found.keys()), "n": list(found.values())})
                    found = Counter()
        yield pd.DataFrame({"key": list(found.keys()), "n": list(found.values())}, dtype="int64")

    return texts.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def shingle_places(text: Column, bits: np.ndarray, sizes: list[int], reach: int) -> Column:
    """Per text: its number of words, and each shingle in the sieve with its place and the words around it.

    ``around`` has up to ``reach`` words before the place and as many from there on.
    """
    ship_package()

    def places(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words, hits = words_of(text), []
                for size in sizes:
                    keys = shingle_keys(words, size)
                    hits += [{"key": int(keys[i].view("i8")), "place": i, "around": b" ".join(words[max(i - reach, 0):i + reach]).decode("utf-8", "replace")}
                             for i in passing(keys, bits).tolist()]
                rows.append((len(words), hits))
            yield pd.DataFrame(rows, columns=["n_words", "hits"])

    places.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(places, "n_words long, hits array<struct<key: long, place: long, around: string>>")(text)


def covered_words(spans: Column) -> Column:
    """Words inside any of the ``spans`` (sorted structs of ``start`` and ``size``), each counted once."""
    empty = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, span: Column) -> Column:
        end = F.greatest(seen["end"], span["start"] + span["size"])
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(seen["end"], span["start"])).alias("n"))

    return F.aggregate(spans, empty, add, lambda seen: seen["n"])


def overlaps(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", doc_id: str = "doc_id", text: str = "text",
             window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` are the places (``start``, from 0, and ``size`` in words) where a window of an
    item stands in the document, ``n_hit`` is the number of words inside them, and ``items``
    are the ids, as sorted strings, of the items that those windows belong to.  A null or
    empty text has no words.  Repeated documents each get their row; items that share an id
    count as one, and one without an id hits words but is not listed.
    """
    checkpoint_root(docs.sparkSession)
    cut = windows(benchmark, item, "text", window, shingle).checkpoint()
    known = (
        cut.groupBy("words").agg(F.first("size").alias("size"), F.first("keys").alias("keys"), F.sort_array(F.collect_set("item")).alias("items"))
        .withColumn("owners", F.xxhash64("items")).checkpoint()
    )
    sizes = [r[0] for r in known.select(F.least("size", F.lit(shingle)).alias("s")).distinct().orderBy("s").collect()]
    parts = known.select("words", "size", "owners", F.posexplode("keys").alias("at", "key"))
    texts = docs.select(F.col(text).alias("text"))
    frequencies = shingle_frequencies(texts, sieve(parts), sizes)
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "at")).alias("rarest")
    prefixes = (
        parts.join(frequencies, "key", "left").groupBy("words", "size", "owners").agg(rarest)
        .select("words", "size", "owners", "rarest.key", "rarest.at").checkpoint()
    )
    marked = (
        docs.select(F.col(doc_id).alias("doc_id"), shingle_places(F.col(text), sieve(prefixes), sizes, window).alias("m"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "m.*").checkpoint()
    )
    start, before = F.col("place") - F.col("at"), F.least("place", F.lit(window))
    found = (
        marked.select("row", "n_words", F.explode("hits").alias("h")).select("row", "n_words", "h.*").join(prefixes, "key")
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .where(F.array_join(F.slice(F.split("around", " "), (before - F.col("at") + 1).cast("int"), F.col("size")), " ") == F.col("words"))
        .groupBy("row").agg(F.sort_array(F.collect_set(F.struct(start.alias("start"), F.col("size").cast("long").alias("size")))).alias("spans"),
                            F.sort_array(F.collect_set("owners")).alias("owners"))
    ).checkpoint()
    # Copies of a passage have the same owners, so the items are listed once for all of them.
    listed = (
        found.select("owners").distinct().select("owners", F.explode("owners").alias("one"))
        .join(known.select(F.col("owners").alias("one"), "items").dropDuplicates(["one"]), "one")
        .select("owners", F.explode("items").alias("item")).groupBy("owners").agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    told = marked.drop("hits").join(found.join(listed, "owners", "left").drop("owners"), "row", "left")
    return told.select(
        "doc_id", "n_words", F.coalesce(covered_words(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start: long, size: long>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
