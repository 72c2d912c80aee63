"""Packing documents into as few fixed-length token sequences as possible.

Only the histogram of piece lengths decides how full sequences can get, so the
packing problem is solved on it, whatever the number of documents. A
configuration is a multiset of lengths that fits one sequence. The linear
program "cover every length with as few configurations as possible" is solved
by multiplicative weights: lengths that lag behind get a higher price, and a
knapsack dynamic program finds the configuration of highest total price. The
fractional solution is rounded down and what it leaves is placed best-fit, the
longest first. Pieces in the order of their length then take the places of
their length one after another.

Defined results: a null text is an empty one and gives only the end token;
documents longer than a sequence are cut into full pieces, of which the first
may be shorter; repeated rows are packed each; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .rows import place_in_order
from .tokens import default_ranks, encoding

END = 2
#: A configuration: (length, how many pieces of it), ascending.
Lengths = tuple[tuple[int, int], ...]
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, capacity: int, ranks_file: str, keep_ids: bool = False) -> DataFrame:
    """The pieces of each document, with their token ids if ``keep_ids``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks_file).encode_to_numpy
        for batch in batches:
            rows, ids_of = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), END).astype("<u4")
                start = 0
                for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    if keep_ids:
                        ids_of.append(ids[start:end].astype("i4"))
                    start = end
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids_of, pa.list_(pa.int32()))] * keep_ids, [*"abcde", "ids"][: 5 + keep_ids])

    schema = PIECES + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_configuration(price: np.ndarray) -> Counter:
    """The lengths that fit ``len(price) - 1`` tokens with the highest total price.

    ``price[n]`` is that of length n; lengths without a price aren't used.
    """
    capacity = len(price) - 1
    lengths = np.flatnonzero(price > 0)
    value, chosen = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=int)
    prices = price[lengths]
    for room in range(1, capacity + 1):
        fit = np.searchsorted(lengths, room, side="right")
        value[room] = value[room - 1]
        if fit:
            totals = value[room - lengths[:fit]] + prices[:fit]
            best = int(totals.argmax())
            if totals[best] > value[room]:
                value[room], chosen[room] = totals[best], lengths[best]
    found, room = Counter(), capacity
    while room > 0:
        if chosen[room]:
            found[int(chosen[room])] += 1
            room -= int(chosen[room])
        else:
            room -= 1
    return found


def fractional_configurations(demand: np.ndarray, rounds: int, rate: float) -> dict[Lengths, float]:
    """Solve the covering program by multiplicative weights: configurations and their shares.

    Each round prices lengths by their size, times a weight that falls with
    every piece already covered, and adds the dearest configuration.
    """
    capacity = len(demand) - 1
    size = np.arange(capacity + 1)
    step = float(size @ demand) / capacity / rounds
    weight = (demand > 0) / max(capacity, 1) * size
    used: dict[Lengths, float] = defaultdict(float)
    for _ in range(rounds if step else 0):
        found = best_configuration(weight)
        used[tuple(sorted(found.items()))] += step
        for n, k in found.items():
            weight[n] *= np.exp(-rate * min(1.0, k * step / demand[n]))
    return used


def configurations(demand: np.ndarray, rounds: int = 600, rate: float = 0.1) -> list[tuple[Lengths, int]]:
    """Configurations and how many sequences use each; together they hold ``demand`` exactly.

    ``demand[n]`` counts the pieces of length n, up to the capacity. The
    fractional solution is scaled, rounded down and completed best-fit; the
    scale that needs the fewest sequences counts. A scale of 0 is best-fit
    alone, so the result never needs more.
    """
    open_demand = demand.copy()
    open_demand[-1] = 0
    shares = fractional_configurations(open_demand, rounds, rate)
    found = []
    for scale in (1.0, 0.75, 0.5, 0.25, 0.0):
        rest, placed = demand.copy(), Counter()
        for lengths, share in shares.items():
            times = min(int(share * scale), *(int(rest[n]) // k for n, k in lengths))
            placed[lengths] += times
            for n, k in lengths:
                rest[n] -= k * times
        placed.update(best_fit(rest))
        found.append([(lengths, times) for lengths, times in placed.items() if times])
    return min(found, key=lambda solution: sum(times for _, times in solution))


def best_fit(demand: np.ndarray) -> Counter:
    """Best-fit decreasing on a histogram: sequences filled alike are one entry."""
    capacity = len(demand) - 1
    by_room: dict[int, Counter] = defaultdict(Counter)
    for n in range(capacity, 0, -1):
        count = int(demand[n])
        for room in range(n, capacity):
            if not count:
                break
            # the tightest sequence stays the tightest until no further piece of this length fits it
            for filled in list(by_room[room]):
                for each in (room // n, count % (room // n)):
                    moved = min(by_room[room][filled], count // each) if each else 0
                    if moved:
                        by_room[room][filled] -= moved
                        by_room[room - each * n][filled + (n,) * each] += moved
                        count -= moved * each
                if not by_room[room][filled]:
                    del by_room[room][filled]
        each = capacity // n
        full, over = divmod(count, each)
        if full:
            by_room[capacity - each * n][(n,) * each] += full
        if over:
            by_room[capacity - over * n][(n,) * over] += 1
    found: Counter = Counter()
    for sequences in by_room.values():
        for filled, times in sequences.items():
            found[tuple(sorted(Counter(filled).items()))] += times
    return found


def places(demand: np.ndarray) -> dict[str, np.ndarray]:
    """Where pieces in order of length go: each row serves a run of them, from ``at``."""
    rows, sequence = [], 0
    for lengths, times in configurations(demand):
        offset = 0
        for n, k in lengths:
            rows.append((n, sequence, k, offset, k * times))
            offset += n * k
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return {"at": np.cumsum(table[:, 4]) - table[:, 4], "length": table[:, 0], "sequence": table[:, 1], "each": table[:, 2], "offset": table[:, 3]}


def pack(docs: DataFrame, capacity: int = 1024, ranks_file: str | None = None, keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset (and ids).

    The histogram has one row per length and the table of places a few
    thousand, however many documents there are.
    """
    pieces = materialize(token_pieces(docs, capacity, ranks_file or default_ranks(), keep_ids))
    demand = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        demand[length] = count
    table = places(demand)

    @F.pandas_udf("sequence_id long, offset long")
    def place(position: pd.Series) -> pd.DataFrame:
        at = position.to_numpy()
        row = np.searchsorted(table["at"], at, side="right") - 1
        copy, turn = np.divmod(at - table["at"][row], table["each"][row])
        return pd.DataFrame({"sequence_id": table["sequence"][row] + copy, "offset": table["offset"][row] + turn * table["length"][row]})

    ordered = place_in_order(pieces, "length", "doc_id", "piece", "start", "ids_crc32")
    return ordered.withColumn("place", place("position")).select(*pieces.columns[:5], "place.*", *pieces.columns[5:])


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
