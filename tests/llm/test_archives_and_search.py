import base64
import hashlib
import random

from quotaflow.llm import mtree, warc


def test_pages_come_back_from_the_archives(spark):
    pages = [(0, "http://a/\nx", "same"), (1, None, "other"), (2, "http://b", "same"), (3, "http://c", None), (4, "u", ""),
             (5, "u", "é" * 900_000), (6, "u", "\r\n\r\nWARC/1.1\r\n"), (7, "u", "é" * 900_000)]
    table = spark.createDataFrame([(*p, "kept") for p in pages], "page_id long, url string, html string, digest string")
    for least in (0, 5):
        first, expected = {}, {}
        for i, _, html in pages:
            data = (html or "").encode()
            refers = first.setdefault(data, i) if len(data) >= least else i
            expected[i] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if refers == i else "revisit", None if refers == i else refers)
        rows = warc.round_trip(table, least).collect()
        assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows} == expected
        assert len(rows) == len(pages)
    assert warc.round_trip(table.limit(0)).count() == 0


def test_payload_chunks_add_up_to_the_payload(spark):
    html = "0123456789" * 1_000
    records = spark.createDataFrame([(1, "u", bytearray(html.encode()))], "record_id long, url string, payload binary")
    files = warc.write_archives(warc.chunked(warc.with_revisits(records, 0), 700), warc.archive_folder(spark))
    chunks = warc.read_archives(files, 700).orderBy("chunk_no").collect()
    assert b"".join(c["data"] for c in chunks).decode() == html
    assert [c["payload_bytes"] for c in chunks] == [*range(700, 10_000, 700), 10_000]
    assert [c["last"] for c in chunks] == [False] * 14 + [True]


def test_top_k_equals_all_products(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, [rng.randint(-40, 40) for _ in range(6)]) for i in range(900)] + [(i, [3, 1, 4, 1, 5, 9]) for i in range(900, 1_500)]
    rows += [(1_500, None), (None, [1, 2]), (1_502, [7]), (1_503, [])]
    monkeypatch.setattr(mtree, "PAGE_ROWS", 32)
    monkeypatch.setattr(mtree, "TREE_ROWS", 200)
    monkeypatch.setattr(mtree, "QUERY_ROWS", 20)
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    usable = [(i, v) for i, v in rows if i is not None and v is not None]
    found = {}
    for r in mtree.top_k(table, table.where("vec_id % 30 = 0"), 5).collect():
        found[r["query_id"], r["rank"]] = (r["vec_id"], r["score"])
    expected = {}
    for q, v in usable:
        if q % 30 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable if i != q)[:5]
            expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(scores, 1)}
    assert found == expected
    assert mtree.top_k(table.limit(0), table.limit(0), 5).count() == 0


def test_repeated_rows_take_no_ranks(spark):
    rows = [(i, [i, 1]) for i in range(1, 12)]
    table = spark.createDataFrame(rows + [(11, [11, 1])] * 7 + [(10, [10, 1])], "vec_id long, vector array<long>")
    found = [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in mtree.top_k(table, table.where("vec_id = 11"), 5).collect()]
    assert sorted(found) == [(11, n, 11 - n, 11 * (11 - n) + 1) for n in range(1, 6)]


def test_vectors_with_null_or_infinite_components_take_no_part(spark):
    table = spark.createDataFrame([(1, [0.5, -0.001]), (2, [None, 1.0]), (3, [float("nan")]), (4, [float("-inf")]), (5, None), (6, [])], "vec_id int, v array<float>")
    assert [r[0] for r in table.select(mtree.lattice(table["v"])).collect()] == [[128, -1], None, None, None, None, []]
