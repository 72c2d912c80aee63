"""Web archives (WARC) of pages, and an index of their captures in global order.

Pages are written as WARC records by Spark's own writer, so a lost executor
leaves no half-written archive. Pages of equal content are stored once: the one
with the largest id is the response, the others revisit it. Reading an archive
back gives a run of captures sorted by URL key and time. The runs are merged,
one range of keys per task, by a loser tree: each capture taken costs one
comparison per level of the tree.

Defined results: a null html is an empty page; a null url is named after the
page; rows repeated with the same id and content are responses each; an empty
table gives an empty index.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, work_path

CRLF = "\r\n"
CAPTURES = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, record_start long, record_bytes long"
)
KEY = ("url_key", "captured_at", "page_id", "record_start")
#: Archives are about this long, so that a task can hold one.
ARCHIVE_BYTES = 16 << 20
#: Pages longer than this go to archives of their own, with few records each.
LONG_PAGE, LONG_RECORDS = 256 << 10, 8


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32, as archives state it: four groups of 40 bits become eight letters each."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured_at: str) -> None:
    """One record per page below ``path``; ``captured_at`` is the time of the crawl in ISO format."""
    html = F.coalesce(F.col("html"), F.lit(""))
    data = F.encode(html, "UTF-8")
    page = pages.select("page_id", "url", html.alias("html"), base32_sha1(data).alias("digest"), F.octet_length(data).alias("bytes"))
    groups = page.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"), F.sum("bytes").alias("bytes"))
    groups = materialize(groups)
    is_long = F.col("bytes") > F.lit(LONG_PAGE) * F.col("copies")
    total = groups.agg(F.sum("bytes").alias("bytes"), F.sum("copies").alias("pages"), F.max(is_long).alias("any_long")).first()
    # written on its own, so that its measured size decides whether the pages must be shuffled to meet it
    copied = materialize(groups.filter(F.col("copies") > 1).select("digest", "refers_to"))
    known = page.join(copied, "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("refers_to"), F.col("refers_to").isNotNull() & F.col("page_id").isNull())
    name = lambda number: F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("bytes"), F.lit(CRLF * 2))
    body = F.when(revisit, "").otherwise(F.col("html"))
    head = F.concat(
        F.lit("WARC/1.1" + CRLF + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(CRLF + "WARC-Record-ID: "), name(F.col("page_id")),
        F.lit(f"{CRLF}WARC-Date: {captured_at}{CRLF}WARC-Target-URI: "), url,
        F.lit(CRLF + "WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit(f"{CRLF}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{CRLF}WARC-Refers-To: "), name(F.col("refers_to"))
        )).otherwise(""),
        F.lit(CRLF + "Content-Type: application/http; msgtype=response" + CRLF + "Content-Length: "),
        F.octet_length(F.encode(answer, "UTF-8")) + F.when(revisit, 0).otherwise(F.col("bytes")), F.lit(CRLF * 2),
    )
    each = max(1, int(ARCHIVE_BYTES * (total["pages"] or 1) / max(total["bytes"] or 1, 1)))
    parts = [(F.col("bytes") <= LONG_PAGE, min(each, (1 << 30) // LONG_PAGE))]
    if total["any_long"]:
        parts.append((F.col("bytes") > LONG_PAGE, LONG_RECORDS))
    for part, most in parts:
        record = known.filter(part).select(F.concat(head, answer, body).alias("value"))
        record.write.mode("append").option("lineSep", CRLF * 2).option("maxRecordsPerFile", most).text(path)


def url_key(url: str) -> str:
    """The URL with its host turned round, so that pages of a site sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}".lower() if host else url.lower()


def records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Start, length, header fields in lower case and block of each record."""
    at = 0
    while at < len(archive):
        head_end = archive.index(b"\r\n\r\n", at)
        fields = dict(re.findall(r"^([^:\r\n]+):[ \t]*(.*?)\r?$", archive[at:head_end].decode("utf-8", "replace"), re.M))
        fields = {name.lower(): value for name, value in fields.items()}
        start = head_end + 4
        end = start + int(fields["content-length"])
        yield at, end - at, fields, archive[start:end]
        at = end + 4


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def capture(fields: dict[str, str], block: bytes) -> tuple:
    """The index entry of a record, its digest taken from the payload where it has one."""
    head, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
    if not revisit and size != len(payload):
        raise ValueError(f"{fields['warc-record-id']}: {len(payload)} bytes instead of {size}")
    digest = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        url_key(fields["warc-target-uri"]), fields["warc-date"], _number(fields["warc-record-id"]), size, digest, fields["warc-type"], _number(fields.get("warc-refers-to"))
    )


def _order(row: dict) -> tuple:
    """What captures are sorted by; a missing page id comes first."""
    return row["url_key"], row["captured_at"], row["page_id"] is not None, row["page_id"] or 0, row["record_start"]


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of each archive, sorted: one run per archive."""
    columns = [part.split()[0] for part in CAPTURES.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = [(*capture(fields, block), archive, start, size) for start, size, fields, block in records(content.as_py())]
                rows = sorted((dict(zip(columns, row)) for row in found), key=_order)
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema(list(zip(columns, (text, text, number, number, text, text, number, text, number, number))))
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, CAPTURES)


class LoserTree:
    """Merges sorted runs: inner nodes keep the loser of their match, the winner goes on.

    Taking the winner replays only the matches on its own path to the root.
    """

    def __init__(self, runs: list[Iterator[dict]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [0] * len(runs)
        winners = [0] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if len(runs) > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None
        return _order(self.heads[a]) <= _order(self.heads[b])

    def __iter__(self) -> Iterator[dict]:
        while self.runs and self.heads[self.winner] is not None:
            yield self.heads[self.winner]
            self.heads[self.winner] = next(self.runs[self.winner], None)
            node = (self.winner + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], self.winner):
                    self.winner, self.losers[node] = self.losers[node], self.winner
                node //= 2


def merge_runs(runs: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and page id, from the first partition to the last.

    Each task merges its range of keys; it holds that range's index entries.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[pa.RecordBatch]] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            archives = batch.column("archive").to_pylist()
            cuts = [0, *(i for i in range(1, len(archives)) if archives[i] != archives[i - 1]), len(archives)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    parts.setdefault(archives[start], []).append(batch.slice(start, end - start))
        rows = lambda run: (row for batch in run for start in range(0, len(batch), 256) for row in batch.slice(start, 256).to_pylist())
        merged: list[dict] = []
        for row in LoserTree([rows(run) for run in parts.values()]):
            merged.append(row)
            if len(merged) == 10_000:
                yield pa.RecordBatch.from_pylist(merged, schema=schema)
                merged = []
        if merged:
            yield pa.RecordBatch.from_pylist(merged, schema=schema)

    ranged = runs.repartitionByRange(*KEY).sortWithinPartitions("archive", *KEY)
    return ranged.mapInArrow(merge, CAPTURES)


def archive(pages: DataFrame, captured_at: str = "2026-01-01T00:00:00Z", path: str | None = None) -> DataFrame:
    """Write ``pages`` to archives and return the merged index of what can be read back."""
    home = path or work_path(pages.sparkSession, "archives")
    write_archives(pages, home, captured_at)
    return merge_runs(materialize(capture_runs(pages.sparkSession, home)))
