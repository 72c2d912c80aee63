from corpus_pipeline import STAGES, run, source_mix
from storlens.session import materialize

from .tables import documents, words


def corpus(spark):
    clean = [(k, words(k * 300, 60 + k % 50), "en", "a" if k % 3 else "b") for k in range(60)]
    near = words(0, 60).replace(words(20, 1), "changed")
    return documents(spark, [*clean, (100, clean[5][1]), (101, near), (102, None), (103, "same words " * 50), (7, *clean[7][1:])])


def test_each_stage_takes_effect(spark):
    docs, left = corpus(spark), {}
    for name, stage in STAGES[:3]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.columns == corpus(spark).columns
        left[name] = sorted(r["doc_id"] for r in docs.collect())
    clean = set(range(60))
    assert left["quality rules"] == sorted([*clean, 100, 101, 7])
    assert left["exact duplicates"] == sorted({*clean, 100, 101} - {5})
    assert left["near duplicates"] == sorted({*clean, 100, 101} - {5, 0})
    mixed = materialize(source_mix(spark, docs, ""))
    assert set(r["doc_id"] for r in mixed.collect()) <= set(left["near duplicates"])


def test_whole_run_and_empty_table(spark, tmp_path):
    corpus(spark).write.parquet(f"{tmp_path}/full/documents.parquet")
    packed = run(spark, f"{tmp_path}/full")
    assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns) and packed.count() > 0
    corpus(spark).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert run(spark, f"{tmp_path}/none").count() == 0
