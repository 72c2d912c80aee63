from pyspark.sql import functions as F

from storlens.llm.exact_dedup import deduplicate
from storlens.llm.rows import rows_kept
from storlens.session import work_path

from .tables import documents

ROWS = [(1, "a b"), (2, "a b"), (7, "a b "), (3, None), (4, ""), (5, "long " * 50_000), (6, "long " * 50_000), (8, "é"), (8, "é"), (None, "a b")]


def found(df):
    return sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in df.collect())


EXPECTED = sorted(
    [(1, 2, 3, False), (2, 2, 3, True), (0, 2, 3, False), (7, 7, 1, True), (3, 4, 2, False), (4, 4, 2, True), (5, 6, 2, False), (6, 6, 2, True), (8, 8, 2, False), (8, 8, 2, True)]
)


def test_largest_id_of_equal_texts_stays(spark):
    assert found(deduplicate(documents(spark, ROWS))) == EXPECTED


def test_equal_digests_of_different_texts_are_told_apart(spark):
    weak = lambda text: F.length(text).cast("string")
    assert found(deduplicate(documents(spark, [*ROWS, (9, "b a")]), digest=weak)) == sorted([*EXPECTED, (9, 9, 1, True)])


def test_state_remembers_texts_of_earlier_runs(spark):
    state = work_path(spark, "state")
    deduplicate(documents(spark, [(1, "old"), (2, "new"), (9, "first")]), state_dir=state)
    second = deduplicate(documents(spark, [(5, "old"), (6, "other"), (9, "first")]), state_dir=state)
    assert found(second) == [(1, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True), (9, 9, 2, False), (9, 9, 2, True)]
    third = deduplicate(documents(spark, [(3, "old"), (7, None)]), state_dir=state)
    assert found(third) == [(1, 5, 3, False), (3, 5, 3, False), (5, 5, 3, True), (7, 7, 1, True)]


def test_texts_of_earlier_runs_are_compared_whole(spark):
    state, weak = work_path(spark, "state"), lambda text: F.length(text).cast("string")
    deduplicate(documents(spark, [(1, "ab"), (2, "abc")]), weak, state)
    assert found(deduplicate(documents(spark, [(3, "ba"), (4, "ab")]), weak, state)) == [(1, 4, 2, False), (3, 3, 1, True), (4, 4, 2, True)]


def test_groups_match_a_plain_version(spark):
    rows = [(k, f"text {k % 37}" if k % 5 else None) for k in range(400)]
    plain = {}
    for k, text in rows:
        plain.setdefault(text, []).append(k)
    expected = sorted((k, max(group), len(group), k == max(group)) for group in plain.values() for k in group)
    assert found(deduplicate(documents(spark, rows))) == expected


def test_one_row_of_repeated_ones_is_kept(spark):
    docs = documents(spark, ROWS)
    kept = rows_kept(docs, deduplicate(docs), once=True)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 6, 7, 8]


def test_empty_table(spark):
    assert deduplicate(documents(spark, ROWS).limit(0)).count() == 0
