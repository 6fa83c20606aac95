"""Token counts under a unigram vocabulary, by dynamic programming over a trie.

The best segmentation of a prefix does not depend on what follows it.  Distinct
pre-tokens are inserted in a trie, and each node gets its forward score once, for all
pre-tokens that share the prefix; the counts at terminal nodes are kept.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.llm.bpe import PRE_TOKEN
from quotaflow.llm.worker_state import worker_state
from quotaflow.runtime import ship_package

#: Characters of text whose pre-tokens share one trie, and counts that a worker remembers.
SLICE = 200_000
REMEMBERED = 300_000


def rank_scores(path: str) -> dict[bytes, float]:
    """Log-probabilities of a rank file's pieces by Zipf's law; single bytes count as the rarest."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    norm = math.log(sum(1 / (r + 1) for r in range(len(ranks))))
    return {p: -math.log((len(ranks) if len(p) == 1 else r) + 1) - norm for p, r in ranks.items()}


class TokenCounter:
    """Counts of the most probable segmentations; of equally probable ones, the one with fewer tokens."""

    def __init__(self, scores: dict[bytes, float]) -> None:
        self.counts: dict[str, int] = {}
        self.endings: dict = {}
        for piece, score in scores.items():
            node = self.endings
            for byte in reversed(piece):
                node = node.setdefault(byte, {})
            node[-1] = score

    def learn(self, pieces: set[str]) -> None:
        """Insert the pieces in a trie, score each new node once and keep the terminal counts.

        A node is (children, negated score, count); the nodes above it on the path hold
        what its own score is made from.
        """
        root: tuple[dict, float, int] = ({}, 0.0, 0)
        for piece in pieces:
            data, path = piece.encode("utf-8", "replace"), [root]
            for at, byte in enumerate(data):
                children = path[-1][0]
                node = children.get(byte)
                if node is None:
                    best, ending, start = (math.inf, 0), self.endings, at
                    while start >= 0 and (ending := ending.get(data[start])) is not None:
                        if (score := ending.get(-1)) is not None:
                            before = path[start]
                            best = min(best, (before[1] - score, before[2] + 1))
                        start -= 1
                    node = children[byte] = ({}, *best)
                path.append(node)
            self.counts[piece] = path[-1][2]

    def count(self, texts: list[str]) -> list[int]:
        pieces = [PRE_TOKEN.findall(t) for t in texts]
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        if unseen := set().union(*pieces).difference(self.counts):
            self.learn(unseen)
        return [sum(map(self.counts.__getitem__, p)) for p in pieces]


def slices(texts: pd.Series) -> Iterator[list[str]]:
    """Neighbouring texts with about ``SLICE`` characters together; a longer text comes alone."""
    part: list[str] = []
    size = 0
    for text in texts:
        if part and size + len(text) > SLICE:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def token_count(text: Column, ranks: str) -> Column:
    """Number of tokens of each text; null and empty texts have none."""
    ship_package()

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = worker_state(("unigram", ranks), lambda: TokenCounter(rank_scores(ranks)))
        for texts in batches:
            yield pd.Series([n for part in slices(texts) for n in counter.count(part)], dtype="int64")

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(count, "long")(F.coalesce(text, F.lit("")))
