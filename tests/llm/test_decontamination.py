import random
import re

from quotaflow.llm import decontamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_overlap(text, items, size):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        wanted = plain_words(passage)
        length = min(size, len(wanted))
        for i in range(len(wanted) - length + 1 if wanted else 0):
            for at in range(len(words) - length + 1):
                if words[at:at + length] == wanted[i:i + length]:
                    hit |= set(range(at, at + length))
                    found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def test_overlaps_equal_a_search_at_every_place(spark):
    rng = random.Random(8)
    pool = "red blue sun\u0085x été 7 moon".split(" ")
    items = [(i, " ".join(rng.choices(pool, k=n))) for i, n in enumerate((1, 2, 4, 5, 7, 10, 11, 14, 30, 12))]
    items += [(3, "Another, text\twith   the\nsame id as one before it, ok?"), (None, "no id but words " * 3), (20, None), (21, " .. "), (22, items[7][1])]
    texts = [None, "", "...", "red", "RED\x00blue", "x " * 3000]
    for _ in range(60):
        words = rng.choices(pool, k=rng.randrange(40))
        if rng.random() < 0.6:
            words[len(words) // 2:len(words) // 2] = (rng.choice(items)[1] or "").upper().split()[:rng.choice([9, 10, 40])]
        texts.append(rng.choice([" ", "-", "\n"]).join(words))
    texts += texts[-5:]
    docs = spark.createDataFrame([(i % 62, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, items string, row int")
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, size int")
    for some, size in ((benchmark, 10), (benchmark.where("item_id > 4"), 10), (benchmark.where("item_id > 4"), 6)):
        kept = [(r["item_id"], r["text"]) for r in some.collect()]
        rows = decontamination.overlaps(docs, some, window=size).collect()
        got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in rows)
        assert got == sorted((i % 62, *plain_overlap(t, kept, size)) for i, t in enumerate(texts))


def test_empty_tables_have_no_overlaps(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert decontamination.overlaps(docs.limit(0), items).count() == 0
    assert [(r["n_words"], r["n_hit"], r["spans"], r["items"]) for r in decontamination.overlaps(docs, items.limit(0)).collect()] == [(3, 0, [], [])]
