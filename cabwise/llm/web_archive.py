"""Web pages to WARC files and back, with a merged index of captures.

Pages are written as WARC records by Spark's text writer, whose line separator
is the blank line that ends a record. Of pages with equal payloads one is
stored and the others revisit it. Reading gives an index: each archive is a
run of captures sorted by URL key and time; the runs are dealt out by ranges
of the key, and each range is merged from its runs by a loser tree. Rows come
out in the order of the whole index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cabwise.storage import fresh_folder

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Pages in a file at most; a file is read by one task.
PAGES_PER_FILE = 4000
ENTRY = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long"
)


@F.pandas_udf(StringType())
def _base32(hexes: pd.Series) -> pd.Series:
    return hexes.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode())


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write `pages` (page_id, url, html) as gzipped WARC files into `folder`, which must not exist.

    A null html is an empty payload. Of the pages with the same payload of at
    least `least_bytes` bytes, the one with the smallest id is stored and the
    others become revisit records.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("sha1")).withColumn(
        "size", F.octet_length("payload")
    )
    stored = (
        sized.where(F.col("size") >= least_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("stored_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    marked = sized.join(stored, "sha1", "left").withColumn("revisits", F.coalesce(F.col("page_id") != F.col("stored_id"), F.lit(False)))
    revisits = F.col("revisits")
    block = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("size").cast("string"),
        F.lit(CRLF * 2),
        F.when(revisits, "").otherwise(F.col("payload")),
    )
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "),
        F.when(revisits, "revisit").otherwise("response"),
        F.lit(CRLF),
        _line("WARC-Record-ID", _urn(F.col("page_id"))),
        _line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.col("sha1")))),
        F.when(revisits, F.concat(_line("WARC-Refers-To", _urn(F.col("stored_id"))), F.lit(f"WARC-Profile: {PROFILE}{CRLF}"))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}Content-Length: "),
        F.octet_length("block").cast("string"),
        F.lit(CRLF * 2),
    )
    records = marked.withColumn("block", block).select(F.concat(header, "block").alias("value"))
    writer = records.write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE)
    writer.text(folder)


def url_key(url: str | None) -> str:
    """The sort key of a URL: host labels from last to first, then path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").strip().lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset in the unpacked archive, headers, block) of each record."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)))
    offset = 0
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record at offset {offset}")
        size, headers = len(version), {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            size += len(line)
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]) or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at offset {offset} is cut short")
        yield offset, headers, block
        offset += size + 2 + len(block) + 4


def _page_id(urn: str | None) -> int | None:
    return int(urn[len("<urn:page:") : -1]) if urn else None


def _entry(archive: str, offset: int, headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b":")[2])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response" and (
        len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(f"the payload at offset {offset} of {archive} doesn't match its digest")
    url = headers.get("warc-target-uri")
    return (
        url_key(url),
        headers["warc-date"],
        _page_id(headers.get("warc-record-id")),
        url,
        headers["warc-type"],
        _page_id(headers.get("warc-refers-to")),
        size,
        digest,
        archive,
        offset,
    )


def _order(entry: tuple) -> tuple:
    """URL key, time, page id (none first), then the place in the archives."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[8], entry[9]


def _frame(entries: list[tuple]) -> pd.DataFrame:
    columns = [part.split()[0] for part in ENTRY.split(", ")]
    frame = pd.DataFrame(entries, columns=columns)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def _sorted_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive, content in zip(batch["path"], batch["content"], strict=True):
            name = archive.rpartition("/")[2]
            yield _frame(sorted((_entry(name, *record) for record in read_records(content)), key=_order))


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a loser tree: each entry costs one comparison per level.

    An inner node holds the run that lost there; the overall winner is node 0.
    """
    size = len(runs)
    if not size:
        return
    places = [0] * size
    keys = [_order(run[0]) if run else None for run in runs]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or keys[a] is not None and (keys[a], a) < (keys[b], b)

    tree, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], tree[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1]
    while keys[winner] is not None:
        run = runs[winner]
        yield run[places[winner]]
        places[winner] += 1
        keys[winner] = _order(run[places[winner]]) if places[winner] < len(run) else None
        node = (winner + size) // 2
        while node:
            if beats(tree[node], winner):
                winner, tree[node] = tree[node], winner
            node //= 2


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A range of the index from the parts of the runs that fall into it."""
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        batch = batch.astype({"page_id": "Int64", "refers_to": "Int64"}).astype(object).where(batch.notna(), None)
        for entry in batch.itertuples(index=False, name=None):
            runs.setdefault(entry[8], []).append(entry)
    for run in runs.values():
        run.sort(key=_order)  # linear where the shuffle has kept the run's order
    merged, held = merge_runs(list(runs.values())), []
    for entry in merged:
        held.append(entry)
        if len(held) == 10_000:
            yield _frame(held)
            held = []
    if held:
        yield _frame(held)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in the WARC files of `folder`, ordered by URL key, time and page."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    runs = archives.mapInPandas(_sorted_runs, ENTRY)
    return runs.repartitionByRange("url_key", "captured_at", "page_id", "archive", "offset").mapInPandas(_merged, ENTRY)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all web pages to WARC files in the shared folder and return what the files hold."""
    folder = fresh_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    index = read_index(spark, folder)
    return index.select(*first, *(c for c in index.columns if c not in first))
