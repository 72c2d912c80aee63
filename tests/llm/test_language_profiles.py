import random

from storlens.llm import language_profiles
from storlens.llm.language_profiles import Profiles, gram_counts, learn, predict

from .tables import documents


def text(parts, seed, n):
    """Made-up prose of a made-up language: words joined from its syllables."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(n))


LATIN, NORTH = ["re", "que", "ta", "ló", "os"], ["th", "ing", "er", "ß", "sch"]


def test_held_out_texts_get_their_language(spark):
    labelled = [(k, text(LATIN, k, 60), "la", "a") for k in range(40)] + [(100 + k, text(NORTH, k, 60), "no", "a") for k in range(40)]
    profiles = learn(documents(spark, [*labelled, (500, None, "la", "a"), (501, text(NORTH, 1, 9), None, "a")]))
    asked = [(k, text(LATIN if k % 2 else NORTH, 1000 + k, 5 + k)) for k in range(40)] + [(90, None), (91, "123 !?"), (92, text(LATIN, 5, 40_000))]
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in predict(documents(spark, asked), profiles).collect()}
    assert all(found[k][0] == ("la" if k % 2 else "no") for k in range(40))
    assert found[90] == found[91] == ("und", 0.0) and found[92][0] == "la"
    assert all(0 <= score <= 1 for _, score in found.values())


def test_long_texts_count_the_same_in_parts(monkeypatch):
    long = text(LATIN + NORTH, 3, 50)
    whole = gram_counts(long)
    monkeypatch.setattr(language_profiles, "PART", 7)
    parts = gram_counts(long)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()


def test_nothing_learned(spark):
    profiles = learn(documents(spark, [(1, "text", None, "a")]))
    assert profiles.names == [] and Profiles({}, 10).predict("text") == ("und", 0.0)
