"""Exact byte-level BPE encoding in linear time, and decoding by an offset table.

Encoding does not replay the merges.  An Aho-Corasick automaton finds the longest
vocabulary token at every position of a pre-token; the encoder appends tokens from
left to right, taking a shorter one or stepping back where two neighbours are not
compatible.  Two tokens are compatible when BPE would never merge across the border
between them, and the only sequence of pairwise compatible tokens is the one that
BPE makes.  Each position is given up at most once, so very long pre-tokens take
linear time.

Token ids are held as packed little-endian unsigned 32-bit integers in a binary
column, the form in which training shards store them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.slices import in_slices
from quotaflow.llm.worker_state import worker_state
from quotaflow.runtime import ship_package

#: The split pattern of byte-level pre-tokenisation; white space is Unicode's property of that name.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Pre-tokens whose ids a worker remembers before it starts afresh.
REMEMBERED = 200_000
NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenTexts:
    """The bytes of each token of a byte-level BPE tokenizer file in JSON form: all that decoding needs."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ids = {bytes(letters[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in special}
        text = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for piece, i in [*ids.items(), *((s.encode(), i) for s, i in special.items())]:
            text[i] = piece
        self.lengths = np.array([len(t) for t in text], dtype=np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.blob = np.frombuffer(b"".join(text), dtype=np.uint8)
        self._prepare_encoding(model["merges"], letters, ids, special, text)

    def _prepare_encoding(self, merges: list, letters: dict[str, int], ids: dict[bytes, int], special: dict[str, int], text: list[bytes]) -> None:
        """Decoding needs nothing more."""

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; ids outside the vocabulary stand for nothing."""
        ids = np.frombuffer(packed, dtype="<u4").astype(np.int64)
        ids = ids[ids < len(self.lengths)]
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return ""
        source = np.repeat(self.offsets[ids] - ends + lengths, lengths) + np.arange(ends[-1])
        return self.blob[source].tobytes().decode("utf-8", "replace")


class Vocabulary(TokenTexts):
    """A byte-level BPE vocabulary with its merges, which encodes as well."""

    def _prepare_encoding(self, merges: list, letters: dict[str, int], ids: dict[bytes, int], special: dict[str, int], text: list[bytes]) -> None:
        self.special, self.text = special, text
        self.ids = {piece.decode("latin-1"): i for piece, i in ids.items()}
        self.length = [len(t) for t in text]
        self._read_merges(merges, letters, ids)

        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.shorter = [self._longest_inner_prefix(t.decode("latin-1")) for t in self.text]
        self.compatible_pairs: dict[int, bool] = {}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def _read_merges(self, merges: list, letters: dict[str, int], ids: dict[bytes, int]) -> None:
        """For each token the rank of the merge that makes it (-1 for a byte) and its two parts."""
        self.made_at = [-1] * len(self.text)
        self.parts: list[tuple[int, int] | None] = [None] * len(self.text)
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(merges):
            left, right = (bytes(letters[c] for c in part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.merge_rank[pair] = rank
            if self.parts[whole] is None:
                self.made_at[whole], self.parts[whole] = rank, pair

    def _longest_inner_prefix(self, piece: str) -> int | None:
        return next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None)

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves these neighbours apart.

        The merges that made both tokens are undone from the latest to the first.  At
        each moment one piece of either token touches the border; the tokens are
        incompatible if those two merge before either is used up by its own token.
        Equal merges run from left to right.
        """
        known = self.compatible_pairs.get(left << 32 | right)
        if known is not None:
            return known
        a, b, a_until, b_until, apart = left, right, NEVER, NEVER, True
        while True:
            rank = self.merge_rank.get((a, b))
            if rank is not None and rank < a_until and rank <= b_until:
                apart = False
                break
            if self.parts[a] is None and self.parts[b] is None:
                break
            if self.made_at[a] > self.made_at[b]:
                a_until, a = self.made_at[a], self.parts[a][1]
            else:
                b_until, b = self.made_at[b], self.parts[b][0]
        if len(self.compatible_pairs) >= REMEMBERED:
            self.compatible_pairs.clear()
        self.compatible_pairs[left << 32 | right] = apart
        return apart

    def encode_pre_token(self, piece: str) -> list[int]:
        """The ids of one pre-token, given as one character per UTF-8 byte."""
        if (whole := self.ids.get(piece)) is not None:
            return [whole]
        length, shorter, compatible = self.length, self.shorter, self.compatible
        longest = [0] * len(piece)
        for end, token in self.automaton.iter(piece):
            longest[end + 1 - length[token]] = token
        found: list[int] = []
        given_up = set()
        at, token = 0, longest[0]
        while True:
            end = at + length[token]
            if end not in given_up and (not found or compatible(found[-1], token)):
                found.append(token)
                if end == len(piece):
                    return found
                at, token = end, longest[end]
            elif shorter[token] is not None:
                token = shorter[token]
            else:
                given_up.add(at)
                token = found.pop()
                at -= length[token]


class PackedIds(dict):
    """Packed ids of the pre-tokens met so far; a missing one is encoded on access."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = self.vocabulary.encode_pre_token(piece.encode("utf-8", "replace").decode("latin-1"))
        packed = np.array(ids, dtype="<u4").tobytes()
        if len(piece) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text; the strings of special tokens become those tokens."""
        special, parts, at = self.vocabulary.special, [], 0
        for hit in self.vocabulary.special_pattern.finditer(text):
            parts += map(self.__getitem__, PRE_TOKEN.findall(text, at, hit.start()))
            parts.append(np.array([special[hit.group()]], dtype="<u4").tobytes())
            at = hit.end()
        parts.extend(map(self.__getitem__, PRE_TOKEN.findall(text[at:] if at else text)))
        return b"".join(parts)


def encode_text(text: Column, tokenizer: str) -> Column:
    """Packed token ids of a text column; a null text counts as empty and gives no ids."""
    ship_package()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packed = worker_state(("bpe", tokenizer), lambda: PackedIds(Vocabulary(tokenizer)))
        for texts in in_slices(batches):
            yield pa.array([packed.encode(t) for t in texts], pa.binary())

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "binary")(F.coalesce(text, F.lit("")))


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """The text of a column of packed token ids; null ids give an empty text."""
    ship_package()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_texts = worker_state(("token texts", tokenizer), lambda: TokenTexts(tokenizer))
        for packed in in_slices(batches):
            yield pa.array([token_texts.decode(p) for p in packed], pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string")(F.coalesce(ids, F.lit(b"")))


def tokenize(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed), ``n_tokens`` and ``decoded``, the text the ids stand for.

    Each row is encoded by itself: repeated rows repeat their ids, an empty table stays
    empty, and columns of these three names are replaced.
    """
    encoded = docs.withColumn("token_ids", encode_text(F.col(text), tokenizer))
    return encoded.withColumns({
        "n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
        "decoded": decode_ids(F.col("token_ids"), tokenizer),
    })
