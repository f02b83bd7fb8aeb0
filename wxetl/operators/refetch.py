"""Keep a raw zone up to date by fetching only files that are new or changed at the source.

The zone records of every file which content it stored and which version the source named
then (size and time of change, or an entity tag). A file whose source names the same version
is not downloaded. Another version is downloaded and compared by content: a file that was only
compressed or copied again counts as unchanged.

What is stored is read, or looked up in the record, before anything is fetched, so a task that
is tried again after it replaced a file still reports the change.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import time
import uuid
import zlib
from collections.abc import Callable, Iterator
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from urllib.parse import urlsplit
from urllib.request import Request, url2pathname, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from wxetl.operators.landing import GZIP_MAGIC, download, escaped, read_stored, source_address, store_bytes
from wxetl.session import materialize
from wxetl.sources import fs

RECORDS = "_fetch_records"
RECORD = "target_key string, fingerprint string, version string"
STORED = "id string, url string, " + RECORD
OUTCOME = "station_id string, status string, n_bytes long, " + RECORD


def fingerprint(data: bytes) -> str:
    """Names the encoding and the content of a file; times in a gzip header don't count."""
    if data[:2] != GZIP_MAGIC:
        return "plain " + hashlib.sha256(data).hexdigest()
    digest = hashlib.sha256()
    try:
        with gzip.open(io.BytesIO(data)) as content:
            while block := content.read(1 << 20):
                digest.update(block)
    except (OSError, EOFError, zlib.error):
        return "damaged " + hashlib.sha256(data).hexdigest()
    return "gzip " + digest.hexdigest()


def source_version(url: str) -> str | None:
    """What a source says about its version of a file, without sending the file.

    None if it says nothing that is sure to change with the content. A time of change in
    whole seconds is sure only when that second was over.
    """
    source = source_address(url)
    try:
        if source.startswith("file:"):
            info = os.stat(url2pathname(urlsplit(source).path))
            return f"{info.st_size} bytes at {info.st_mtime_ns}"
        with urlopen(Request(source, method="HEAD"), timeout=120) as response:
            tag, changed, now = (response.headers.get(name) for name in ("ETag", "Last-Modified", "Date"))
            length = response.headers.get("Content-Length")
        if tag:
            return f"tag {tag}"
        if changed and now and parsedate_to_datetime(changed) < parsedate_to_datetime(now):
            return f"{length} bytes at {changed}"
    except (OSError, HTTPException, ValueError):
        pass  # the download decides whether the file is missing
    return None


def _stored(root: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Complete the record: files that are gone lose theirs, unknown ones are read."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for row in pdf.itertuples(index=False):
                known = isinstance(row.fingerprint, str)
                data = read_stored(f"{root}/{row.target_key}", 1 if known else None)
                if data is None:
                    rows.append((row.id, row.url, row.target_key, None, None))
                else:
                    rows.append(tuple(row) if known else (row.id, row.url, row.target_key, fingerprint(data), None))
            yield pd.DataFrame(rows, columns=["id", "url", "target_key", "fingerprint", "version"])

    return run


def _fetch_one(url: str, target: str, old: str | None, old_version: str | None) -> tuple:
    """(status, downloaded bytes, fingerprint, version) after one request."""
    version = source_version(url)
    if old and version and version == old_version:
        return "unchanged", 0, old, version
    try:
        data = download(url)
    except (OSError, HTTPException):
        return "failed", 0, old, old_version
    if data is None:
        return "missing", 0, old, old_version
    new = fingerprint(data)
    if new == old:
        return "unchanged", len(data), old, version
    store_bytes(target, data)
    return "changed" if old else "new", len(data), new, version


def _fetch(root: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for row in pdf.itertuples(index=False):
                old, old_version = (v if isinstance(v, str) else None for v in (row.fingerprint, row.version))
                status, n_bytes, new, version = _fetch_one(
                    escaped(row.url), f"{root}/{row.target_key}", old, old_version
                )
                rows.append((row.id, status, n_bytes, row.target_key, new, version))
            yield pd.DataFrame(
                rows, columns=["station_id", "status", "n_bytes", "target_key", "fingerprint", "version"]
            )

    return run


def recorded(spark: SparkSession, zone_root: str) -> DataFrame:
    """The newest complete record of a zone's files; empty before the first one."""
    folder = f"{zone_root.rstrip('/')}/{RECORDS}"
    for name in sorted(fs.list_names(spark, folder), reverse=True):
        if fs.exists(spark, f"{folder}/{name}/_SUCCESS"):
            return spark.read.schema(RECORD).parquet(f"{folder}/{name}")
    return spark.createDataFrame([], RECORD)


def fetch_changed(requests: DataFrame, zone_root: str, max_concurrency: int = 16) -> DataFrame:
    """station_id, status and n_bytes (downloaded) of every request.

    Statuses: 'new', 'changed' (both stored), 'unchanged', 'missing' (the source has no such
    file; an earlier one stays) and 'failed' (errors that lasted; the next run tries again).
    """
    spark, root = requests.sparkSession, zone_root.rstrip("/")
    records = recorded(spark, root)
    wanted = requests.select("id", "url", "target_key").join(records, "target_key", "left")
    ordered = wanted.select("id", "url", "target_key", "fingerprint", "version").repartition(max_concurrency)
    stored = materialize(ordered.mapInPandas(_stored(root), STORED), "stored-files")
    outcome = materialize(stored.repartition(max_concurrency).mapInPandas(_fetch(root), OUTCOME), "fetched-changes")

    others = records.join(outcome, "target_key", "left_anti")
    current = outcome.filter("fingerprint is not null").select("target_key", "fingerprint", "version")
    current.unionByName(others).write.parquet(f"{root}/{RECORDS}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    return outcome.select("station_id", "status", "n_bytes")
