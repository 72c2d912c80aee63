import base64
import hashlib
import random

from storlens.llm.web_archives import LoserTree, archive, url_key

#: Made-up pages: ids, addresses and contents.
PAGES = [
    (1, "http://www.b.example/x?q=1", "<p>é\r\n\r\nWARC/1.1\r\n</p>"),
    (2, "http://a.example/", "same"),
    (9, "http://a.example/y", "same"),
    (4, None, None),
    (5, "http://a.example/a b", ""),
    (6, "http://[broken", "z" * 200_000),
]


def test_archives_give_back_every_page(spark):
    table = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload_digest string").repartition(3)
    found = archive(table).collect()
    by_id = {r["page_id"]: r for r in found}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        assert by_id[page_id]["payload_bytes"] == len(data)
        assert by_id[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {k: r["refers_to"] for k, r in by_id.items() if r["record_type"] == "revisit"} == {2: 9, 4: 5}
    keys = [(r["url_key"], r["captured_at"], r["page_id"]) for r in found]
    assert keys == sorted(keys)


def test_empty_table(spark):
    assert archive(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_tree_merges_any_number_of_runs():
    draw = random.Random(2)
    row = lambda: {"url_key": draw.choice("abc"), "captured_at": "", "page_id": draw.choice([None, 1, 2]), "record_start": draw.randrange(9)}
    order = lambda r: (r["url_key"], r["page_id"] or 0, r["record_start"])
    for k in range(12):
        runs = [sorted((row() for _ in range(draw.randrange(6))), key=order) for _ in range(k)]
        merged = list(LoserTree([iter(run) for run in runs]))
        assert list(map(order, merged)) == sorted(order(r) for run in runs for r in run)


def test_pages_of_a_site_share_a_prefix():
    assert url_key("https://www.News.example.org/A?b=C") == "org,example,news)/a?b=c"


def test_long_pages_get_archives_of_their_own(spark):
    sizes = {k: 300_000 if k % 3 == 0 else 50 for k in range(60)}
    table = spark.createDataFrame([(k, f"http://a.example/{k}", chr(97 + k % 20) * n + str(k)) for k, n in sizes.items()], "page_id long, url string, html string")
    found = archive(table.coalesce(1)).collect()
    assert {r["page_id"]: r["payload_bytes"] for r in found} == {k: n + len(str(k)) for k, n in sizes.items()}
    held = {}
    for r in found:
        held.setdefault(r["archive"], []).append(sizes[r["page_id"]])
    assert all(len(set(pages)) == 1 for pages in held.values()) and max(len(p) for p in held.values() if p[0] > 50) <= 8
