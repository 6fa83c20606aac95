"""I-Match document fingerprints over randomised lexicon subsets.

A lexicon keeps the terms whose inverse document frequency lies in a band.  Each of
several random subsets of it gives one hash of a text: that of the text's distinct terms
in the subset, sorted.  Subsets of several sizes are drawn, as a long text needs a
sparse one and a short text a dense one for a hash that survives an edit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.runtime import ship_package

#: Terms in more than this share of the documents say too little, those in fewer than the second are noise.
COMMONEST, RAREST = 0.1, 0.002
#: Subsets keep one in 2**level of the lexicon's terms; so many are drawn for each level.
LEVELS = tuple(range(16))
DRAWS = 16
SEEDS = np.arange(1, DRAWS + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15)
#: Distinct terms that a task counts before it passes the counts on.
COUNTED = 400_000
#: Subsets with a term of either text that a level needs to be compared.
FEWEST = 5


def term_hashes(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct lower-case words."""
    return np.unique(np.array([xxhash.xxh64_intdigest(w) for w in set(text.lower().encode("utf-8", "replace").split())], dtype="u8"))


def lexicon(docs: DataFrame, commonest: float = COMMONEST, rarest: float = RAREST) -> np.ndarray:
    """Sorted hashes of the terms in the band, from the document frequencies of the whole corpus.

    Each kept term is in at least ``rarest`` of the documents.  So there are at most
    (mean number of distinct terms a document) / ``rarest`` of them, at any corpus size.
    """
    ship_package()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(term_hashes(text).view("i8").tolist())
                if len(found) > COUNTED:
                    yield pd.DataFrame({"term": list(found.keys()), "n": list(found.values())})
                    found = Counter()
        yield pd.DataFrame({"term": list(found.keys()), "n": list(found.values())}, dtype="int64")

    total = docs.count()
    counts = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(count, "term long, n long")
    kept = counts.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n").between(rarest * total, commonest * total))
    return np.sort(kept.select("term").toPandas()["term"].to_numpy(dtype="int64").view("u8"))


def fingerprint_of(text: str, terms: np.ndarray) -> str:
    """Four hex digits for each subset, ``0000`` where the text has no term in it.

    A text with fewer than four terms in the lexicon is told by all of its terms.
    """
    found = term_hashes(text)
    kept = found[terms[np.searchsorted(terms, found) % len(terms)] == found] if len(terms) else found
    if len(kept) < 4:
        kept = found
    if not len(kept):
        return "0000" * DRAWS * len(LEVELS)
    mixed = (kept[:, None] ^ SEEDS) * np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(32)
    # A term is in the subsets up to the level that its trailing zero bits reach.
    lowest = (mixed & (~mixed + np.uint64(1))).astype(float)
    reached = np.minimum(np.frexp(lowest)[1] - 1, LEVELS[-1]) * DRAWS + np.arange(DRAWS)
    high, low = (np.bincount(reached.ravel(), half.ravel().astype(float), len(LEVELS) * DRAWS).astype("u8").reshape(-1, DRAWS)
                 for half in (mixed >> np.uint64(32), mixed & np.uint64(0xFFFFFFFF)))
    sums = np.cumsum(((high << np.uint64(32)) + low)[::-1], axis=0, dtype="u8")[::-1]
    digests = (sums * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(0xFFFF) + np.uint64(1)
    return np.where(sums > 0, digests, 0).astype(">u2").tobytes().hex()


def likeness_of(a: str, b: str) -> float:
    """Share of equal hashes, from 0 to 1, at the level where the fingerprints agree most.

    Subsets with no term of either text do not count, and a level needs ``FEWEST`` that do.
    Equal fingerprints have likeness 1.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s), dtype=">u2").reshape(len(LEVELS), DRAWS) for s in (a, b))
    told = ((x > 0) | (y > 0)).sum(axis=1)
    same = ((x == y) & (x > 0)).sum(axis=1)
    return float(np.max(np.where(told >= FEWEST, same / np.maximum(told, 1), 0.0)))


def fingerprint(text: Column, terms: np.ndarray) -> Column:
    """The fingerprint of each text; a null text counts as empty and has only zeros."""
    ship_package()

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, terms) for t in texts], dtype=object)

    fingerprints.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(fingerprints, "string")(F.coalesce(text, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns; null where either is null."""
    ship_package()

    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(x, y) if x and y else None for x, y in zip(a, b)], dtype=float)

    compare.__annotations__ = {"a": pd.Series, "b": pd.Series, "return": pd.Series}
    return F.pandas_udf(compare, "double")(a, b)
