import os
from collections import Counter
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from storlens.llm.vocabulary_alignment import align

from .tables import documents, words

TEXTS = [
    "The storage of photographs, unbelievably, is inexpensive.", "Größe und Übermut tun selten gut", "tabs\tand\n\nlines  of   blanks ",
    "<|endoftext|> and </s> are plain here <0x41>", "日本語のテキスト🙂", "a▁b isn't given back", "", None, " ", "x" * 5000, "naïve café", "The storage of photographs",
]


def plain_tokens(text):
    """Ids and bytes by the tokenizers' own files, straight from their definitions."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(c): c for c in printable} | {chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in printable)}
    found_a = [(k, bytes(letter[c] for c in a.id_to_token(k))) for k in a.encode(" " + text, add_special_tokens=False).ids]
    found_b = []
    for k in b.encode(text):
        piece = b.id_to_piece(k)
        found_b.append((k, bytes([int(piece[3:5], 16)]) if b.is_byte(k) else piece.replace("▁", " ").encode()))
    return found_a, found_b


def plain_alignment(text):
    a, b = plain_tokens(text) if text else ([], [])
    if any(b"".join(t for _, t in tokens) != f" {text}".encode() for tokens in (a, b)):
        return [], [], [], []
    ends = []
    for tokens in (a, b):
        at, found = 0, {}
        for k, token in tokens:
            at += len(token)
            found[at] = k
        ends.append(found)
    common = sorted(ends[0].keys() & ends[1].keys())
    groups, start = [], 0
    for end in common:
        parts = []
        for found in ends:
            parts.append(",".join(str(k) for at, k in sorted(found.items()) if start < at <= end))
        groups.append("|".join(parts))
        start = end
    return a, b, groups, [(ends[0][end], ends[1][end]) for end in common]


def test_matches_a_plain_alignment(spark):
    rows = list(enumerate(TEXTS + [words(k, 30) for k in range(20)]))
    documents_, links = align(documents(spark, rows))
    found = {r["doc_id"]: tuple(r)[1:] for r in documents_.collect()}
    plain = {k: plain_alignment(text) for k, text in rows}
    counts = Counter(link for *_, linked in plain.values() for link in linked)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for k, (a, b, groups, linked) in plain.items():
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[link] == most[link[1]] for link in linked)
        assert found[k] == (len(a), len(b), len(groups), len(linked), best, sum(counts[link] for link in linked), digest), rows[k]
    assert {(r["a"], r["b"]): (r["links"], r["best"]) for r in links.collect()} == {link: (n, n == most[link[1]]) for link, n in counts.items()}


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [(1, "two rows"), (1, "two rows"), (None, None)])
    assert sorted((r["n_a"], r["n_links"]) for r in align(docs)[0].collect())[0] == (0, 0)
    assert align(docs)[0].filter("count_sum = 2 * n_links and n_a > 0").count() == 2
    assert align(docs.limit(0))[0].count() == 0
