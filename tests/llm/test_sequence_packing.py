import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storlens.llm.sequence_packing import END, best_configuration, configurations, pack, sequences

from .tables import documents, words


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(1, 64), min_size=1, max_size=300))
def test_configurations_hold_the_demand_exactly(lengths):
    demand = np.bincount(lengths, minlength=65)
    held = np.zeros(65, dtype=int)
    for configuration, times in configurations(demand, rounds=40):
        assert sum(n * k for n, k in configuration) <= 64
        for n, k in configuration:
            held[n] += k * times
    assert (held == demand).all()


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(1, 64), min_size=1, max_size=200))
def test_never_more_sequences_than_best_fit_decreasing(lengths):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 64) - n)
    assert sum(times for _, times in configurations(np.bincount(lengths, minlength=65), rounds=20)) <= len(rooms)


def test_dearest_configuration():
    price = np.zeros(11)
    price[[3, 4, 7]] = 3, 4.5, 7.6
    assert best_configuration(price) == {7: 1, 3: 1}


def test_few_sequences_for_many_documents():
    draw = np.random.default_rng(1)
    demand = np.bincount(np.exp(draw.normal(5, 1, 20_000)).astype(int).clip(1, 1024), minlength=1025)
    used = sum(times for _, times in configurations(demand, rounds=200))
    assert used <= 1.005 * (demand @ np.arange(1025)) / 1024 + 1


def test_pieces_hold_the_tokens_of_the_whole_text(spark):
    texts = {1: words(1, 700), 2: None, 3: "", 4: "  a\n\n<|endoftext|> ß漢字😀 12,345", 5: "x" * 30_000, 6: "short"}
    packed = pack(documents(spark, [*texts.items(), (6, "short")]), capacity=256, keep_ids=True)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert tokenizer.token_to_id("<|endoftext|>") in tokenizer.encode(texts[4]).ids
    rows = packed.collect()
    for doc_id, text in texts.items():
        pieces = sorted({tuple(r)[1:5] + (tuple(r["ids"]),) for r in rows if r["doc_id"] == doc_id})
        ids = [i for p in pieces for i in p[-1]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        assert all(p[3] == zlib.crc32(np.array(p[-1], dtype="<u4")) and p[2] == len(p[-1]) for p in pieces)
        assert all(p[2] == 256 for p in pieces[1:])
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == len(by_sequence.setdefault(r["sequence_id"], []))
        by_sequence[r["sequence_id"]] += r["ids"]
    assert max(map(len, by_sequence.values())) <= 256
    assert {r["sequence_id"]: r["ids"] for r in sequences(packed).collect()} == by_sequence


def test_empty_table(spark):
    assert pack(documents(spark, [(1, "a")]).limit(0)).count() == 0
