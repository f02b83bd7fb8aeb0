"""Errors of the source server, and the storage paths that fetching understands."""

from io import BytesIO

import pytest

from wxetl.functions.paths import arrow_uri


@pytest.mark.parametrize(
    "path, expected",
    [
        ("s3a://zone/raw/a.gz", "s3://zone/raw/a.gz"),
        ("file:/data/a.gz", "file:///data/a.gz"),
        ("file:///data/a.gz", "file:///data/a.gz"),
        ("/data/a.gz", "/data/a.gz"),
    ],
)
def test_storage_paths(path, expected):
    assert arrow_uri(path) == expected
