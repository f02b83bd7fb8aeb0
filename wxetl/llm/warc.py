"""Derivatives of web archives: metadata and plain-text records linked to their responses.

Every response record gives two new ones. The ``conversion`` record holds the page as plain
text, the ``metadata`` record what is known about the response: its HTTP headers, title,
language, links and digests. Both refer to the response by its id and keep its target
address and date, so the three can be joined again in any archive tool.

Results for odd rows: a null address or page counts as empty, and an empty page still gives
both records; responses that repeat an id give records that repeat theirs; an empty table
gives an empty result. Extra columns are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxetl.operators.landing import store_bytes

RECORD = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
    "content_type string, block_digest string, source_digest string, content_length bigint, block binary"
)

_QUOTED = r"""(?:[^<>"']|"[^"]*"|'[^']*')*"""
_HIDDEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b{_QUOTED}>.*?(?:</\1\s*>|\Z)", re.S | re.I
)
_TAG = re.compile(rf"<(/?)([a-z][a-z0-9]*)\b{_QUOTED}>|<[!?/][^>]*>", re.I)
_TITLE = re.compile(rf"<title\b{_QUOTED}>(.*?)(?:</title\s*>|\Z)", re.S | re.I)
_LANG = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([\w-]+)""", re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol p pre section table td th tr ul".split()
)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def plain_text(page: str) -> str:
    """The visible text of a page, one line for each block of it."""
    page = _HIDDEN.sub("", page)
    page = _TAG.sub(lambda tag: "\n" if (tag[2] or "").lower() in _BLOCK_TAGS else "", page)
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def page_responses(pages: DataFrame, fetched_at: str = "2026-12-01T00:00:00Z") -> DataFrame:
    """Crawled pages (page_id, url, html) as response records.

    ``fetched_at`` is the date for crawls that did not record one.
    """
    page = F.coalesce(F.col("html"), F.lit(""))
    key = F.concat_ws("\n", F.col("page_id").cast("string"), F.coalesce("url", F.lit("")))
    return pages.select(
        F.concat(F.lit("page:"), F.sha2(key, 256)).alias("source_key"),
        F.coalesce("url", F.lit("")).alias("target_uri"),
        F.lit(fetched_at).alias("warc_date"),
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8").alias("http_headers"),
        page.alias("payload"),
    )


def response_id(source_key: str) -> str:
    """The record id of a response: a given ``<urn:uuid:...>``, or one made from its key."""
    return source_key if source_key.startswith("<urn:") else f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source_key)}>"


def _metadata(uri: str, headers: str, page: str, payload: bytes) -> str:
    """The fields of a metadata record: one ``name: value`` a line."""
    title, lang = _TITLE.search(page), _LANG.search(page)
    fields = [("httpHeader", line.strip()) for line in headers.splitlines() if line.strip()]
    fields.append(("payloadLength", str(len(payload))))
    if title:
        fields.append(("title", " ".join(html.unescape(title[1]).split())))
    if lang:
        fields.append(("language", lang[1]))
    for match in _LINK.finditer(page):
        link = html.unescape(next((g for g in match.groups() if g is not None), "")).strip()
        try:
            fields.append(("outlink", "".join(urljoin(uri, link).split())))
        except ValueError:  # an address that no browser could follow either
            fields.append(("invalidLink", "".join(link.split())))
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            records = []
            for row in batch.slice(start, 500).to_pylist():
                source = response_id(row["source_key"])
                page = row["payload"]
                payload = page.encode("utf-8")
                made = (
                    ("metadata", "application/warc-fields", _metadata(row["target_uri"], row["http_headers"], page, payload)),
                    ("conversion", "text/plain; charset=utf-8", plain_text(page)),
                )
                source_digest = digest(payload)
                for kind, content_type, content in made:
                    block = content.encode("utf-8")
                    records.append(
                        {
                            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source + kind)}>",
                            "warc_type": kind,
                            "refers_to": source,
                            "target_uri": row["target_uri"],
                            "warc_date": row["warc_date"],
                            "content_type": content_type,
                            "block_digest": digest(block),
                            "source_digest": source_digest,
                            "content_length": len(block),
                            "block": block,
                        }
                    )
            yield pa.RecordBatch.from_pylist(records)


def derivatives(responses: DataFrame) -> DataFrame:
    """The metadata and the conversion record of every response.

    Responses have source_key (their record id, or any stable key), target_uri, warc_date,
    http_headers and payload.
    """
    names = ["source_key", "target_uri", "warc_date", "http_headers", "payload"]
    rows = responses.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in names])
    return rows.mapInArrow(_derive, RECORD)


def serialise(record: dict) -> bytes:
    """One record in the archive format, compressed as a member of its own."""
    fields = [
        ("WARC-Type", record["warc_type"]),
        ("WARC-Record-ID", record["record_id"]),
        ("WARC-Refers-To", record["refers_to"]),
        ("WARC-Target-URI", "".join(record["target_uri"].split())),
        ("WARC-Date", record["warc_date"]),
        ("WARC-Block-Digest", record["block_digest"]),
        ("WARC-Source-Payload-Digest", record["source_digest"]),
        ("Content-Type", record["content_type"]),
        ("Content-Length", str(record["content_length"])),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v) + "\r\n"
    return gzip.compress(head.encode("utf-8") + record["block"] + b"\r\n\r\n", mtime=0)


def write_warc(records: DataFrame, folder: str, file_bytes: int = 1 << 28) -> DataFrame:
    """Write records as ``.warc.gz`` files of about ``file_bytes``; returns file and records.

    Each task writes its own files under fixed names, so a repeated task replaces them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        members: list[bytes] = []
        size = number = 0

        def flush() -> pa.RecordBatch:
            name = f"part-{part:05d}-{number:04d}.warc.gz"
            store_bytes(f"{folder.rstrip('/')}/{name}", b"".join(members))
            return pa.RecordBatch.from_pydict({"file": [name], "records": [len(members)]})

        for batch in batches:
            for record in batch.to_pylist():
                members.append(serialise(record))
                size += len(members[-1])
                if size >= file_bytes:
                    yield flush()
                    members, size, number = [], 0, number + 1
        if members:
            yield flush()

    written = records.mapInArrow(write, "file string, records bigint").toArrow()
    return records.sparkSession.createDataFrame(written.to_pandas(), "file string, records bigint")


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of every record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = end + 4
        at = start + int(headers["Content-Length"]) + 4
        yield headers, data[start : at - 4]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of ``.warc.gz`` files: their headers and their block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for headers, block in parse(gzip.decompress(content.as_py())):
                    kind = pa.map_(pa.string(), pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([list(headers.items())], kind), pa.array([block])], names=["headers", "block"]
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("content")
    return files.mapInArrow(read, "headers map<string,string>, block binary")
