"""Which tokens of two tokenizers stand for each other across a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, the text is cut into groups, and the two tokens that end there are
linked. Most groups are one token of A and the token of B with the same bytes;
which that is, a table over A's vocabulary says beforehand, so these links are
counted in one vector per task, as long as the vocabulary. Only the links of
other groups are counted as pairs through a shuffle.

Byte-level BPE in a rank file is tokenizer A, a SentencePiece model B. B puts
a blank before the text, so A is given one as well.

Defined results: a null or empty text has no tokens, nor has one that B doesn't
give back byte for byte (a text that holds U+2581, or one that it normalises);
rows that repeat an id are counted each; an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import materialize
from .tokens import default_ranks, encoding

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, same array<int>, pairs array<long>"


def default_pieces() -> str:
    """The model of the 32k piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabularies:
    """The two tokenizers, the bytes of their tokens, and which tokens of B equal those of A."""

    def __init__(self, ranks_file: str, model_file: str):
        self.a, self.b = encoding(ranks_file), SentencePieceProcessor(model_file=model_file)
        self.bytes_a = [b""] * self.a.n_vocab
        for token in self.a.token_byte_values():
            self.bytes_a[self.a.encode_single_token(token)] = token
        self.bytes_b = [self._piece_bytes(k) for k in range(self.b.get_piece_size())]
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in v]) for v in (self.bytes_a, self.bytes_b))
        # the later of two pieces with equal bytes counts as the same; A has a single token for any bytes
        by_bytes = {token: k for k, token in enumerate(self.bytes_b)}
        self.same = np.array([by_bytes.get(token, -1) if token else -1 for token in self.bytes_a])
        ids = range(max(len(self.bytes_a), len(self.bytes_b)))
        self.written = np.array([b"%d%s" % (k, end) for k in ids for end in (b",", b"|", b";")], dtype=object)

    def _piece_bytes(self, k: int) -> bytes:
        piece = self.b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both; none if either doesn't give back the text."""
        a, b = self.a.encode_ordinary(" " + text) if text else [], self.b.encode(text)
        data = (" " + text).encode()
        if any(b"".join(map(known.__getitem__, ids)) != data for known, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            a, b = [], []
        return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)


@lru_cache(maxsize=2)
def vocabularies(ranks_file: str, model_file: str) -> Vocabularies:
    """Loaded once per Python process."""
    return Vocabularies(ranks_file, model_file)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of A and of B that end each group; both sequences end at the same byte."""
    at = np.searchsorted(ends_b, ends_a)
    shared = ends_b[at] == ends_a
    return np.flatnonzero(shared), at[shared]


def groups_text(known: Vocabularies, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
    """All groups written as ``a1,a2|b1;a3|b2``: ids of A, then ids of B."""
    before_a, before_b = (np.concatenate(([0], last + 1)) for last in (last_a, last_b))
    code_a, code_b = 3 * a, 3 * b
    code_a[last_a] += 1
    code_b[last_b] += 2
    codes = np.empty(len(a) + len(b), dtype=np.int64)
    # a token comes after all earlier ones of its kind and the other kind's tokens of earlier groups
    codes[np.arange(len(a)) + before_b[np.searchsorted(last_a, np.arange(len(a)))]] = code_a
    codes[np.arange(len(b)) + before_a[np.searchsorted(last_b, np.arange(len(b))) + 1]] = code_b
    return b"".join(known.written[codes])[:-1]


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Per document: its counts, its one-to-one groups as ids of A, and its other links as ``id of A << 32 | id of B``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(ranks_file, model_file)
        for batch in batches:
            found = []
            for text in batch.column(2):
                a, b = known.tokens(text.as_py() or "")
                if not len(a):
                    found.append((0, 0, 0, 0, "", [], []))
                    continue
                last_a, last_b = common_ends(known.lengths_a[a].cumsum(), known.lengths_b[b].cumsum())
                end_a, end_b = a[last_a], b[last_b]
                single = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
                same = single & (known.same[end_a] == end_b)
                digest = sha256(groups_text(known, a, b, last_a, last_b)).hexdigest()
                pairs = (end_a << 32 | end_b)[~same]
                found.append((len(a), len(b), len(last_a), len(last_a), digest, end_a[same].astype(np.int32), pairs))
            kinds = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)] if found else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    names = [part.split()[0] for part in ALIGNED.split(", ")]
    numbered = docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"), "text")
    return materialize(numbered.mapInArrow(align, ALIGNED))


def count_same(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each token of A stood alone for its equal in B: a vector per task, summed up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["a", "links"])

    total = np.zeros(size, dtype=np.int64)
    for row in aligned.select("same").mapInArrow(count, "a long, links long").groupBy("a").agg(F.sum("links").alias("links")).collect():
        total[row["a"]] = row["links"]
    return total


def align(docs: DataFrame, ranks_file: str | None = None, model_file: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of all ``docs``.

    Returns the documents (doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256) and the links (a, b, links, best). ``best`` says
    that no other token of A is linked to this one of B more often; ``n_best``
    counts a document's links of that kind, ``count_sum`` adds up how often
    each of its links is found in the corpus.
    """
    ranks_file, model_file = ranks_file or default_ranks(), model_file or default_pieces()
    known = vocabularies(ranks_file, model_file)
    aligned = align_tokens(docs, ranks_file, model_file)
    same = count_same(aligned, len(known.bytes_a))
    pairs = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("links")))
    most = np.zeros(len(known.bytes_b), dtype=np.int64)
    paired = np.flatnonzero(same)
    np.maximum.at(most, known.same[paired], same[paired])
    piece = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    for row in pairs.groupBy(piece.alias("b")).agg(F.max("links").alias("links")).collect():
        most[row["b"]] = max(most[row["b"]], row["links"])
    best = same == most[known.same]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [tokens.values.to_numpy() for tokens in batch.column(1)]
            sums = [pa.array([int(vector[k].sum()) for k in ids], pa.int64()) for vector in (best, same)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *sums], ["row", "n_best", "count_sum"])

    spark = docs.sparkSession
    by_piece = spark.createDataFrame([(k, int(n)) for k, n in enumerate(most) if n], "b long, most long")
    marked = materialize(pairs.withColumn("b", piece).join(by_piece, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best")))
    counts = aligned.select("row", "same").mapInArrow(look_up, "row long, n_best long, count_sum long")
    others = aligned.select("row", F.explode("pairs").alias("pair")).join(marked, "pair")
    others = others.groupBy("row").agg(F.sum(F.col("best").cast("long")).alias("other_best"), F.sum("links").alias("other_sum"))
    total = lambda name, other: (F.col(name) + F.coalesce(F.col(other), F.lit(0))).alias(name)
    documents = aligned.drop("same", "pairs").join(counts, "row").join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", total("n_best", "other_best"), total("count_sum", "other_sum"), "groups_sha256"
    )
    alone = [(int(a), int(known.same[a]), int(same[a]), bool(best[a])) for a in paired]
    links = spark.createDataFrame(alone, "a long, b long, links long, best boolean").unionByName(
        marked.select(F.shiftright("pair", 32).alias("a"), piece.alias("b"), "links", "best")
    )
    return documents, links
