"""Fetching only what changed at the source; the files are made up for the tests."""

import gzip
import os

import pytest

from wxetl.operators import refetch


@pytest.fixture
def source(scratch):
    folder = f"{scratch}/source"
    os.makedirs(folder)
    return folder


def _put(folder, station, text, at, level=6):
    path = f"{folder}/{station}.csv.gz"
    with open(path, "wb") as out:
        out.write(gzip.compress(text.encode(), level, mtime=at))
    os.utime(path, (at, at))


def test_content_counts_and_not_its_wrapping():
    data = b"2020,1\n" * 100
    assert refetch.fingerprint(gzip.compress(data, 1, mtime=1)) == refetch.fingerprint(gzip.compress(data, 9, mtime=2))
    assert refetch.fingerprint(data) != refetch.fingerprint(gzip.compress(data))
    damaged = gzip.compress(data)[:-9]
    assert refetch.fingerprint(damaged) == refetch.fingerprint(damaged) != refetch.fingerprint(gzip.compress(data))
    assert refetch.fingerprint(b"") != refetch.fingerprint(gzip.compress(b""))
