"""SimHash fingerprints of word shingles, and links between near-equal fingerprints.

Links are found by meeting in the middle: two fingerprints at most ``r`` bits apart
share a variant that lies within half of ``r`` from both.  Every distinct fingerprint
emits its variants, and the variants meet in a shuffle.  A group of equal variants
holds only fingerprints from a small ball around it, whatever the size of the corpus,
and is linked to its smallest member instead of in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.components import connected_components
from quotaflow.llm.slices import in_slices
from quotaflow.runtime import ship_package

SEED = 42
#: Shingle hashes whose bits are counted at a time.
BLOCK = 1 << 15


def fingerprint_of(text: str, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 if it has no words.

    A-Z are lowered and words end at ASCII white space.  Every shingle counts as often
    as it occurs, and a bit is set if more than half of the shingle hashes have it.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, dtype=np.int64)
    for at in range(0, total, BLOCK):
        part = words[at:at + BLOCK + size - 1]
        hashes = [xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*(part[i:] for i in range(size))))]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * ones > total).tolist()))


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a signed long; a null text counts as empty."""
    ship_package()

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            yield pa.array(np.array([fingerprint_of(t, shingle_words) for t in texts], dtype="u8").view("i8"))

    fingerprints.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(fingerprints, "long")(F.coalesce(text, F.lit("")))


def ball(radius: int) -> list[tuple[int, int]]:
    """(signed mask, number of bits) of every mask with at most ``radius`` bits."""
    masks = [(sum(1 << i for i in bits), n) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [(m - (1 << 64) if m >> 63 else m, n) for m, n in masks]


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``fp``, ``hub``) that connect all distinct fingerprints up to ``max_bits`` apart.

    One side of a pair lies within the rounded-up half of the distance from a shared
    variant and the other within the rounded-down half; so the smallest member of the
    inner half is a true neighbour of the whole group.
    """
    inner = max_bits // 2
    masks = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n).alias("bits")) for m, n in ball(max_bits - inner)))
    variants = (
        fingerprints.select("fp", F.explode(masks).alias("e"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("e.mask")).alias("variant"), (F.col("e.bits") <= inner).alias("inner"))
    )
    groups = variants.groupBy("variant").agg(
        F.collect_list("fp").alias("members"), F.min(F.when(F.col("inner"), F.col("fp"))).alias("hub"))
    return (
        groups.where((F.size("members") > 1) & F.col("hub").isNotNull())
        .select(F.explode("members").alias("fp"), "hub")
        .where((F.col("fp") != F.col("hub")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("hub"))) <= max_bits))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest document id reachable over links.  Texts without
    words, nulls among them, have the fingerprint zero.  Repeated rows are all returned.
    A row without an id belongs to its group but cannot name it; the id of a group of
    such rows is null.
    """
    spark = docs.sparkSession
    from quotaflow.checkpoints import checkpoint_root

    checkpoint_root(spark)
    marked = docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("fp")).checkpoint()
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    components = connected_components(near_links(classes.select("fp"), max_bits)).toDF("fp", "root")
    rooted = classes.join(components, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root")).checkpoint()
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id").checkpoint()
    return marked.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows that repeat both id and text count as one document, and rows without an id are
    kept.  If an id that stands for a group has several texts, all of them stay, so no
    distinct text is lost.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.where("doc_id = component_id").select("doc_id").distinct()
    text = F.xxhash64("text", F.char_length("text"))
    named = docs.where(F.col("doc_id").isNotNull()).select(F.struct(*docs.columns).alias("row"), "doc_id", text.alias("text_key"))
    once = named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text_key"])
    return once.select("row.*").unionAll(docs.where(F.col("doc_id").isNull()))
