"""Licences of files: TF-IDF cosine of their headers to notice templates, then inheritance.

Notices, file headers and openings of known licences are looked for anywhere in a text.
A file without a notice of its own takes the licence of the nearest directory above it
that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.runtime import ship_package

CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def gnu_notices(name: str, version: str, date: str) -> list[str]:
    """A short notice, the header of source files, and the opening of the licence file."""
    return [
        f"licensed under the GNU {name}, version {version}",
        f"GNU {name} v{version}",
        f"under the terms of the GNU {name} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version",
        f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation",
        f"GNU {name} Version {version}, {date} Copyright (C) Free Software Foundation, Inc.",
    ]


#: Notices, file headers and openings of licence files, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)", "MIT License Copyright (c)", "MIT licensed",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
        "licensed under the BSD 3-Clause License",
    ],
    "LicenseRef-BSD-style": ["governed by a BSD-style license", "BSD-style license"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "licensed under the ISC License", "ISC License Copyright (c)",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "released under the Unlicense"],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages",
        "licensed under the zlib License",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"],
    "EPL-2.0": ["under the terms of the Eclipse Public License 2.0", "under the terms of the Eclipse Public License v2.0", "Eclipse Public License - v 2.0"],
    "GPL-2.0": gnu_notices("General Public License", "2", "June 1991"),
    "GPL-3.0": gnu_notices("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": gnu_notices("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": gnu_notices("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": gnu_notices("Affero General Public License", "3", "19 November 2007"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "CC0-1.0": ["Released into the public domain under CC0 1.0", "CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"],
} | {
    f"CC-{short}-{version}": [f"Licensed under CC {short} {version}", f"Creative Commons {long} {version} {scope}", f"creativecommons.org/licenses/{short}/{version}"]
    for version, scope in (("4.0", "International"), ("3.0", "Unported")) for short, long in CREATIVE_COMMONS.items()
}
#: Every way to write an SPDX identifier, in lower case, with the licence it names.
IDENTIFIERS = {f"{name}{end}".lower(): name for name in NOTICES for end in (("", "-only", "-or-later") if "GPL" in name else ("",))}
for _written, _name in IDENTIFIERS.items():
    NOTICES[_name] += [f"SPDX-License-Identifier: {_written}", f"licensed under {_written}"]
LEAST_COSINE = 0.7
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: A notice names its licence by these words and by its numbers: a text without them is about another licence.
NAMING = re.compile(r"^(apache|mit|mozilla|bsd.*|isc|unlicense|zlib|boost|eclipse|lesser|affero|by|by-.*|attribution.*|.*\d.*)$")
#: Words that make another licence of a GNU notice that lacks them, also where they stand so many words before it.
OTHERWISE, BEFORE = frozenset(("lesser", "library", "affero")), 8
#: Words that may stand between two licences of which one may choose, or which both apply.
JOINING = frozenset(("or", "and", "either", "the", "a", "license", "licence", "under", "public", "general", "gnu", "version"))
#: A denial up to the name of the licence, in the same sentence.
DENIED, DENIED_BEFORE = re.compile(r"\b(not|never|no longer)\b(?!.*\bexcept\b)[^.;:!?]*$", re.DOTALL), 5
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([._-].*)?$"


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


class NoticeMatcher:
    """Cosines to the notices under given document frequencies of the notices' words."""

    def __init__(self, frequencies: dict[str, int], documents: int) -> None:
        self.frequencies, self.documents = frequencies, documents
        self.notices = []
        #: For each anchor word, the notices that have it and its places in them.
        self.anchors: dict[str, list[tuple[int, int]]] = {}
        for name, texts in NOTICES.items():
            for found in map(words, texts):
                raw = self.raw_weights(found)
                size = math.sqrt(sum(x * x for x in raw.values()))
                needed = frozenset(w for w in raw if NAMING.match(w))
                left = 1.0
                for word, weight in sorted(raw.items(), key=lambda x: (-x[1], x[0])):
                    if left < LEAST_COSINE**2:
                        break
                    self.anchors.setdefault(word, []).extend((len(self.notices), at) for at, w in enumerate(found) if w == word)
                    left -= (weight / size) ** 2
                self.notices.append((name, raw, size, len(found), needed, OTHERWISE - raw.keys() if "gnu" in raw else frozenset()))

    def raw_weights(self, found: list[str]) -> dict[str, float]:
        """TF-IDF weights; words outside the notices count as found in no document."""
        return {w: n * (math.log((1 + self.documents) / (1 + self.frequencies.get(w, 0))) + 1) for w, n in Counter(found).items()}

    def match(self, text: str) -> tuple[str | None, float | None]:
        """The licence whose notice has the most weight in the text, and the notice's cosine.

        A notice is compared with windows of its own length, laid so that an anchor word
        falls on its place in the notice.  Without its anchor words a window cannot reach
        the least cosine, by the Cauchy-Schwarz inequality.  Licences joined to the best one
        by "or" or "and" come with it, as in ``MIT OR Apache-2.0``; denied ones do not count.
        """
        found = words(text)
        present = set(found)
        possible = [needed <= present for _, _, _, _, needed, _ in self.notices]
        windows = {(n, max(at - place, 0)) for at, w in enumerate(found) if w in self.anchors for n, place in self.anchors[w] if possible[n]}
        #: Per licence: weight and cosine of its best window, and where its name begins and ends.
        best: dict[str, tuple[float, float, int, int]] = {}
        for n, start in windows:
            name, notice, size, length, needed, otherwise = self.notices[n]
            window = found[start:start + length]
            if not needed.issubset(window) or not otherwise.isdisjoint(found[max(start - BEFORE, 0):start + length]):
                continue
            weights = self.raw_weights(window)
            cosine = sum(x * weights.get(w, 0.0) for w, x in notice.items()) / size / math.sqrt(sum(x * x for x in weights.values()))
            if cosine < LEAST_COSINE:
                continue
            named = [start + i for i, w in enumerate(window) if w in needed] or [start, start + len(window) - 1]
            candidate = (cosine * size, cosine, named[0], named[-1])
            if candidate > best.get(name, (0.0,)) and not denied(text, start, named[0]):
                best[name] = candidate
        if not best:
            return None, None
        first = min(best, key=lambda name: (-best[name][0], name))
        return with_joined(found, first, {name: b[2:] for name, b in best.items()}), min(best[first][1], 1.0)


def denied(text: str, start: int, named: int) -> bool:
    """True if a "not" stands before the licence's name, at most some words before the notice."""
    text = text.lower()
    places = [m.start() for m in islice(WORD.finditer(text), max(start - DENIED_BEFORE, 0), named + 1)]
    return DENIED.search(text[places[0]:places[-1]]) is not None


def with_joined(found: list[str], first: str, named: dict[str, tuple[int, int]]) -> str:
    """``first`` with the licences that "or" or "and" joins to it, in the order of the text."""
    low, high = named[first]
    others = [(*place, name) for name, place in named.items() if name != first]
    others += [(at, at, IDENTIFIERS[w]) for at, w in enumerate(found) if w in IDENTIFIERS]
    expression, held = first, {first}

    def joint(between: list[str]) -> str | None:
        said = {"or", "and"}.intersection(between)
        return said.pop().upper() if len(said) == 1 and JOINING.issuperset(between) else None

    for begin, end, name in sorted(others):
        if begin > high and name not in held and (word := joint(found[high + 1:begin])):
            expression, high = f"{expression} {word} {name}", end
            held.add(name)
    for begin, end, name in sorted(others, reverse=True):
        if end < low and name not in held and (word := joint(found[end + 1:low])):
            expression, low = f"{name} {word} {expression}", begin
            held.add(name)
    return expression


def word_frequencies(files: DataFrame) -> dict[str, int]:
    """In how many files each word of the notices occurs; as many rows as the notices have words."""
    ship_package()
    known = frozenset(w for texts in NOTICES.values() for t in texts for w in words(t))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(known.intersection(words(text)))
        yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())}).astype({"word": object, "n": "int64"})

    counts = files.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(count, "word string, n long")
    return dict(map(tuple, counts.groupBy("word").agg(F.sum("n")).collect()))


def ancestors(path):
    """Every directory above a path with its depth, the root (an empty name) included."""
    steps = F.slice(F.split(path, "/"), 1, F.greatest(F.size(F.split(path, "/")) - 1, F.lit(0)))
    return F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("directory")))


def scan_licenses(files: DataFrame) -> DataFrame:
    """Per row of ``files`` (``file_id``, ``path``, ``text``): ``license``, ``cosine`` and ``inherited_from``.

    A file with a notice has ``inherited_from`` null.  Other files take the licence of the
    nearest directory at or above them with a licence file; of several there, the
    alphabetically first licence.  Null and empty texts have no notice of their own, and a
    null path has no directory.  Repeated rows are all returned.
    """
    matcher = NoticeMatcher(word_frequencies(files), files.count())

    def match(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([matcher.match(t) for t in texts], columns=["license", "cosine"]).astype({"license": object, "cosine": float})

    match.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    found = F.pandas_udf(match, "license string, cosine double")(F.coalesce("text", F.lit("")))
    own = files.select("file_id", "path", found.alias("m")).select("file_id", "path", "m.license", F.nanvl("m.cosine", F.lit(None)).alias("cosine")).checkpoint()
    own = own.withColumn("directory", F.regexp_replace("path", "/?[^/]*$", ""))
    given = (
        own.where(F.col("license").isNotNull() & F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE))
        .groupBy("directory").agg(F.min("license").alias("license"))
    )
    above = own.select("directory").where("directory IS NOT NULL").distinct().select(
        F.col("directory").alias("below"), F.explode(ancestors(F.concat("directory", F.lit("/")))).alias("a")).select("below", "a.*")
    nearest = (
        above.join(given, "directory").groupBy("below")
        .agg(F.max(F.struct("depth", "directory", "license")).alias("n"))
        .select(F.col("below").alias("directory"), F.col("n.directory").alias("from"), F.col("n.license").alias("above_license")).checkpoint()
    )
    return own.join(nearest, "directory", "left").select(
        "file_id", "path", F.coalesce("license", "above_license").alias("license"), "cosine",
        F.when(F.col("license").isNull(), F.col("from")).alias("inherited_from"))
