import random

import numpy as np
import xxhash

from quotaflow.functions.components import connected_components
from quotaflow.llm import imatch, simhash


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(items, linked):
    group = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices("red green blue sun moon star tree leaf".split(), k=60)) for _ in range(12)]
    texts = [None, "", "one", "One", "two words", "Été été\x1cx y"] + base
    for text in base[:6]:
        for _ in range(4):
            words = text.split()
            words[rng.randrange(60)] = "new"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp int, root string")
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    for bits in (1, 2, 3):
        groups = plain_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= bits)
        rows = simhash.near_duplicates(docs, 3, bits).collect()
        assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    kept = simhash.keep_one_each(docs.unionAll(docs), 3, 2)
    assert kept.columns == docs.columns
    groups = plain_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))
    assert simhash.near_duplicates(docs.limit(0), 3, 2).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3), (7, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(200, 260))}


def test_fingerprints_tell_edited_texts_from_others(spark):
    rng = random.Random(2)
    common = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(common, k=80)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    terms = imatch.lexicon(docs, commonest=0.6, rarest=0.02)
    prints = [imatch.fingerprint_of(t, terms) for t in texts]
    edited = [imatch.fingerprint_of(" ".join(t.split()[:72]), terms) for t in texts]
    near = [imatch.likeness_of(a, b) for a, b in zip(prints, edited)]
    far = [imatch.likeness_of(a, b) for a, b in zip(prints, prints[1:])]
    assert sum(near) / len(near) > 0.4 > 0.25 > sum(far) / len(far)
    assert imatch.likeness_of(prints[0], imatch.fingerprint_of(texts[0], terms)) == 1
    rows = docs.select("doc_id", imatch.fingerprint(docs["text"], terms).alias("f")).collect()
    assert [r["f"] for r in rows][:60] == prints and set(rows[60]["f"]) == set(rows[61]["f"]) == {"0"}
    assert len(imatch.lexicon(docs.limit(0))) == 0


def test_long_texts_keep_their_likeness_after_an_edit():
    rng = random.Random(6)
    for n in (200, 2_000, 20_000):
        near = []
        for _ in range(8):
            words = [f"w{rng.randrange(10**9)}" for _ in range(n + n // 4)]
            terms = np.sort(imatch.term_hashes(" ".join(words)))
            near.append(imatch.likeness_of(*(imatch.fingerprint_of(" ".join(w), terms) for w in (words[:n], words[n // 4:]))))
        assert sum(near) / len(near) > 0.4
