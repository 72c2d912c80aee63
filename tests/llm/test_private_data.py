import re

from pyspark.sql import functions as F

from storlens.llm.private_data import certain_spans, examples, find, likely_spans, listed, redacted

from .tables import documents

#: All made up: addresses, card and phone numbers for these tests.
TEXTS = [
    "mail a.b@x.example.com, é.c@d.e.f_g@h.i -- a@b..c @x.y q@w.e@r.t",
    "ip 1.2.3.4.5.6.7.8 and 256.1.1.1 or 001.02.3.255, 1.2.3",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 x4111111111111111x 12 4111111111111111 4 0000000000000",
    "call +1 (234) 555-0100. or +49 30 12-34-567890123456 or +1 or ++44 20 7946 0958",
    "😀 漢字 +1 555 0100 123, a@b.cd",
    None,
    "",
    "a domain of many labels: x@y" + ".z" * 20_000 + " and on",
    "1" * 3000 + " " + "a" * 3000 + "@b.c " + "1 " * 3000,
]


def plain_spans(text):
    """The certain formats, each matched from left to right."""

    def luhn(match):
        digits = [int(d) for d in match if d.isdigit()][::-1]
        return 13 <= len(digits) <= 19 and sum(sum(divmod(d * 2, 10)) if k % 2 else d for k, d in enumerate(digits)) % 10 == 0

    digits = lambda match: sum(c.isdigit() for c in match)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= digits(m) <= 15),
    }
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, (rule, holds) in rules.items() for m in re.finditer(rule, text or "") if holds(m[0]))


def test_certain_spans_match_a_plain_version(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    found = rows.select("text", listed(certain_spans(F.coalesce("text", F.lit("")))).alias("spans")).collect()
    assert all(r["spans"] == plain_spans(r["text"]) for r in found)


def test_generators_propose_written_out_shapes(spark):
    text = "write to jo (at) mail (dot) example (dot) org or call (234) 555-0100, host 10[.]0[.]0[.]7, paid with 4111 1111 1111 1112"
    found = spark.range(1).select(likely_spans(F.lit(text)).alias("s")).first()["s"]
    assert {s["kind"]: s["text"] for s in found} == {
        "email": "jo (at) mail (dot) example (dot) org", "phone": "(234) 555-0100", "ip": "10[.]0[.]0[.]7", "card": "4111 1111 1111 1112",
    }


def test_generators_propose_national_numbers_and_bare_words(spark):
    shapes = ["01 23 45 67 89", "01.23.45.67.89", "912 34 56 78", "030 12345678", "0171/1234567", "0123456789", "john at example dot com"]
    rows = spark.createDataFrame([(f"write or call {s} today", s) for s in shapes], "text string, shape string")
    for row in rows.select("shape", likely_spans(F.col("text")).alias("s")).collect():
        assert row["shape"] in [s["text"] for s in row["s"]]


def test_redaction_keeps_the_rest(spark):
    row = spark.createDataFrame([("a é@b b@c.de, +1 555 0100 123!",)], "text string")
    spans = certain_spans(F.col("text"))
    assert row.select(redacted(F.col("text"), spans).alias("t")).first()["t"] == "a é@b <email>, <phone>!"


def test_trees_add_spans_and_keep_the_certain_ones(spark):
    certain = [(k, f"please write to person{k}@mail{k % 7}.example.com today or call +1 (234) 555-{1000 + k}") for k in range(300)]
    plain = [(1000 + k, f"the parts 12-{k % 90 + 10}-{100 + k} and 555 {k % 80 + 10} {2000 + k} are in store") for k in range(300)]
    shaped = [(2000 + k, f"please write to person{k} (at) mail{k % 7} (dot) example (dot) com today or call +1 (234) 555-{1000 + k}") for k in range(20)]
    docs = documents(spark, certain + plain + shaped + [(3000, None), (1, certain[1][1])])
    found = {r["doc_id"]: r for r in find(docs).collect()}
    assert all(len(found[k]["certain"]) == 2 and set(found[k]["certain"]) <= set(found[k]["spans"]) for k, _ in certain)
    assert sum(len(found[k]["spans"]) == 2 for k, _ in shaped) >= 18
    assert not any(found[k]["spans"] for k, _ in plain) and found[3000]["spans"] == []


def test_trees_learn_from_every_span(spark):
    """All spans are examples, and equal ones share a row; the addresses are made up."""
    span = "struct<kind:string,start:int,end:int,text:string,before:string,after:string>"
    one = lambda text: F.array(F.struct(F.lit("email"), F.lit(3), F.lit(20), text, F.lit("to "), F.lit(" now")).cast(span))
    none, text, even = F.array().cast(f"array<{span}>"), F.concat(F.lit("p"), F.col("id"), F.lit("@mail.example")), F.col("id") % 2 == 0
    found = spark.range(50_000).select(F.when(even, one(text)).otherwise(none).alias("certain"), F.when(even, none).otherwise(one(text)).alias("likely"))
    known = examples(found)[0].groupBy("label").agg(F.sum("weight").alias("n"), F.count("*").alias("rows")).collect()
    assert {r["label"]: r["n"] for r in known} == {0.0: 25_000, 1.0: 25_000}
    assert all(r["rows"] < 2_500 for r in known)


def test_empty_table(spark):
    assert find(documents(spark, [(1, "a")]).limit(0)).count() == 0
