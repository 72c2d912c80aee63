"""Personal data in texts: certain formats, and further spans judged by boosted trees.

Mail addresses, IP addresses, card and phone numbers in their usual formats are
always redacted. Generators with high recall then propose spans that may be
such data in another shape: a mail address with "at" written out, a phone
number without its country, a card number with a wrong digit. Gradient boosted
trees judge each by its format and by the text around it, and a span is
redacted if its score reaches the threshold of its kind.

The trees learn from the corpus itself. Positive examples are the certain spans
rewritten in the shapes above, in the context where they were found; negative
ones are proposals in texts that hold no certain span at all. Thresholds are
the lowest that keep precision on held-out examples, and a kind without such a
threshold adds nothing.

Defined results: a null text is an empty one and has no spans; positions count
code points, ends are exclusive; repeated rows get equal results.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .rows import text_or_empty

KINDS = ("email", "ip", "card", "phone")
#: Matches start where no match could have started before, which keeps long runs of one class linear.
CERTAIN = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Shapes in which such data also occurs.
LIKELY = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?: ?(?:\(at\)|\[at\]|\{at\}|&#64;) ?| at )[A-Za-z0-9-]{1,63}+(?:(?: ?(?:\.|\(dot\)|\[dot\]|\{dot\}) ?| dot )[A-Za-z0-9-]{2,63}+){1,5}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?: ?(?:\[\.\]|\(\.\)|\[dot\]) ?[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?<![0-9A-Za-z])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])(?![A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+.])(?<![0-9][ ./-])\(?[0-9](?:[ ./()-]{0,2}[0-9]){6,14}+(?![0-9A-Za-z])(?![ ./-][0-9])",
}
#: Words that announce each kind in the languages at hand.
CUES = {
    "email": "mail|contact|kontakt|correo|courriel|write to|@",
    "ip": r"\bip\b|server|host|address|adress|dirección|login",
    "card": "card|karte|tarjeta|carte|visa|master|credit|kredit|pay|iban",
    "phone": r"tel|phone|fax|mobil|móvil|portable|call|anruf|llam|appel|ruf",
}
SPAN = "struct<kind:string,start:int,end:int,text:string>"
NEAR = 40


def spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches from left to right with their positions.

    The text between matches and the matches have known lengths, so running
    sums give the positions.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, match: F.struct(F.length(before).alias("gap"), match.alias("text")),
    )

    def add(at: Column, piece: Column) -> Column:
        start = at["end"] + piece["gap"]
        end = start + F.coalesce(F.length(piece["text"]), F.lit(0))
        found = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["text"].alias("text")).cast(SPAN)
        return F.struct(end.alias("end"), F.array_append(at["found"], found).cast(f"array<{SPAN}>").alias("found"))

    none = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.filter(F.aggregate(pieces, none, add, lambda at: at["found"]), lambda span: span["text"].isNotNull())


def luhn_holds(number: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double, its digits added up."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "(?!^)(?!$)")
    values = F.transform(digits, lambda d, at: F.when(at % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    digits = F.length(F.regexp_replace(span["text"], "[^0-9]", ""))
    if kind == "ip":
        return span["text"].rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return luhn_holds(span["text"])
    return digits.between(9, 15) if kind == "phone" else F.lit(True)


def _mark(kind: str) -> str:
    """A character without which no span of the kind can occur."""
    return {"email": "@", "phone": "[+]"}.get(kind, "[0-9]")


def certain_spans(text: Column) -> Column:
    """The spans of the usual formats, by kind and then by position."""
    nothing = F.array().cast(f"array<{SPAN}>")
    found = [
        F.when(text.rlike(_mark(kind)), F.filter(spans(text, CERTAIN[kind], kind), partial(_valid, kind))).otherwise(nothing) for kind in KINDS
    ]
    return F.concat(*found)


def likely_spans(text: Column) -> Column:
    """What the generators propose; proposals may overlap."""
    return F.concat(*[spans(text, LIKELY[kind], kind) for kind in KINDS])


def _in_context(text: Column, found: Column) -> Column:
    """Spans with the text before and after them."""
    return F.transform(
        found,
        lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"),
            F.substring(text, F.greatest(s["start"] - NEAR, F.lit(0)) + 1, F.least(s["start"], F.lit(NEAR))).alias("before"),
            F.substring(text, s["end"] + 1, F.lit(NEAR)).alias("after"),
        ),
    )


def features(proposed: DataFrame) -> tuple[DataFrame, list[str]]:
    """Format and context of each proposed span as numbers, and the names of these columns."""
    text, before, after = F.col("text"), F.lower("before"), F.lower("after")
    count = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    columns = {
        "f_length": F.length(text), "f_digits": count("[0-9]"), "f_letters": count("[A-Za-z]"), "f_blanks": count(" "), "f_dots": count("[.]"),
        "f_dashes": count("-"), "f_brackets": count(r"[()\[\]{}]"), "f_first": F.ascii(text), "f_distinct": F.size(F.array_distinct(F.split(text, ""))),
        "f_before": F.ascii(F.substring(before, -1, 1)), "f_after": F.ascii(after), "f_digits_near": F.length(F.regexp_replace(F.concat(before, after), "[^0-9]", "")),
        **{f"f_is_{kind}": (F.col("kind") == kind) for kind in KINDS},
        **{f"f_cue_{kind}": before.rlike(CUES[kind]) for kind in KINDS},
    }
    return proposed.withColumns({name: F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in columns.items()}), list(columns)


def _rewritten(kind: Column, text: Column) -> Column:
    """A certain span in one of the shapes that the generators look for, chosen by its hash."""
    turn = F.pmod(F.xxhash64(text), F.lit(6))
    written = lambda at, dot: F.regexp_replace(F.regexp_replace(text, "@", at), r"\.", dot)
    mail = F.when(turn < 3, written(" (at) ", " (dot) ")).otherwise(written(" at ", " dot "))
    national = F.regexp_replace(text, r"^\+[0-9]+[ .-]*", "")
    digits = F.concat(F.lit("0"), F.regexp_replace(national, "[^0-9]", ""))
    phone = (
        F.when(turn == 0, digits)
        .when(turn == 1, F.regexp_replace(digits, "([0-9]{2})(?=[0-9])", "$1 "))
        .when(turn == 2, F.regexp_replace(digits, "^([0-9]{4})", "$1/"))
        .when(turn == 3, F.regexp_replace(digits, "^([0-9]{3})", "$1 "))
        .otherwise(national)
    )
    return F.when(kind == "email", mail).when(kind == "ip", F.regexp_replace(text, r"\.", "[.]")).when(kind == "phone", phone).otherwise(text)


def examples(found: DataFrame, seed: int = 3) -> tuple[DataFrame, list[str]]:
    """All labelled spans, and the names of their features.

    Spans that look the same to the trees are one row with their number as
    ``weight``. A quarter, chosen by hash, is ``held_out``.
    """
    certain = found.select(F.explode("certain").alias("s")).select("s.*").withColumn("text", _rewritten(F.col("kind"), F.col("text"))).withColumn("label", F.lit(1.0))
    other = found.filter(F.size("certain") == 0).select(F.explode("likely").alias("s")).select("s.*").withColumn("label", F.lit(0.0))
    held_out = F.pmod(F.xxhash64(F.lit(seed), "kind", "text", "before"), F.lit(4)) == 0
    known, names = features(certain.unionByName(other).withColumn("held_out", held_out))
    return known.groupBy("kind", "label", "held_out", *names).agg(F.count("*").cast("double").alias("weight")), names


def learn(found: DataFrame, precision: float = 0.98, seed: int = 3):
    """The trees and the threshold of each kind, from all examples."""
    known, names = examples(found, seed)
    known = materialize(known)
    if known.select("label").distinct().count() < 2:
        return None, {}
    trees = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=12, maxDepth=4, seed=seed)
    # the table is small in bytes, and would be read by few tasks
    learnt = known.filter(~F.col("held_out")).repartition(found.sparkSession.sparkContext.defaultParallelism, *names)
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), trees]).fit(learnt)
    scored = model.transform(known.filter("held_out")).select("kind", "label", "weight", F.floor(vector_to_array("probability")[1] * 50).alias("bin"))
    bins = scored.groupBy("kind", "bin").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).collect()
    thresholds = {}
    for kind in KINDS:
        right = total = 0
        for row in sorted((r for r in bins if r["kind"] == kind), key=lambda r: -r["bin"]):
            right, total = right + row["right"], total + row["n"]
            if total and right / total >= precision and row["bin"] >= 25:
                thresholds[kind] = row["bin"] / 50
    return model, thresholds


def find(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``certain`` spans, and ``spans`` with those that the trees add."""
    text = text_or_empty()
    read = docs.select(F.col("doc_id").cast("long"), text.alias("text"), certain_spans(text).alias("certain"), likely_spans(text).alias("likely"))
    apart = lambda s: ~F.exists("certain", lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))
    found = materialize(
        read.select(
            "doc_id", F.monotonically_increasing_id().alias("row"), _in_context(F.col("text"), F.col("certain")).alias("certain"),
            _in_context(F.col("text"), F.filter("likely", apart)).alias("likely"),
        )
    )
    place = lambda kind: reduce(lambda a, b: a.when(kind == b[1], b[0]), enumerate(KINDS[1:], 1), F.when(kind == KINDS[0], 0))
    span = lambda s: F.struct(place(s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    certain = F.transform("certain", span)
    model, thresholds = learn(found)
    if not thresholds:
        return found.select("doc_id", certain.alias("certain"), certain.alias("spans"))
    proposed, _ = features(found.select("row", F.explode("likely").alias("s")).select("row", "s.*"))
    least = F.element_at(F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair]), F.col("kind"))
    accepted = model.transform(proposed).filter(vector_to_array("probability")[1] >= least)
    added = accepted.groupBy("row").agg(F.collect_set(span({c: F.col(c) for c in ("kind", "start", "end")})).alias("added"))
    joined = found.join(added, "row", "left")
    every = F.when(F.col("added").isNull(), certain).otherwise(F.array_sort(F.concat(certain, F.col("added"))))
    return joined.select("doc_id", certain.alias("certain"), every.alias("spans"))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    in_order = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(at: Column, s: Column) -> Column:
        kept = F.concat(at["text"], F.substring(text, at["end"] + 1, s["start"] - at["end"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.when(s["start"] < at["end"], at).otherwise(F.struct(s["end"].alias("end"), kept.alias("text")))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    return F.aggregate(in_order, start, replace, lambda at: F.concat(at["text"], F.substring(text, at["end"] + 1, F.length(text))))
