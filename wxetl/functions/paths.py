"""Object-key and file-name expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def basename(key: Column) -> Column:
    """Text after the last '/' of an object key, path or URL."""
    return F.substring_index(key, "/", -1)


def file_stem(name: Column) -> Column:
    """Text before the first '.', so 'A.B.csv.gz' gives 'A' (the whole name if it has no dot)."""
    return F.substring_index(name, ".", 1)


def directly_under(key: Column, prefix: str) -> Column:
    """True for keys of the form '<prefix>/<name>' with no further '/'.

    Sibling folders that merely share the prefix text ('<prefix>_old/...') do not match.
    """
    head = prefix.rstrip("/") + "/"
    rest = F.substring(key, len(head) + 1, 1 << 30)
    return key.startswith(head) & (F.locate("/", rest) == 0) & (F.length(rest) > 0)


def is_gzip_candidate(name: Column) -> Column:
    """A readings file to clean: ends in '.gz' (case matters), not hidden or temporary."""
    return name.endswith(".gz") & ~name.startswith("_") & ~name.startswith(".")


def readings_file_name(station_id: Column) -> Column:
    """Name of a station's monthly readings file."""
    return F.concat(station_id, F.lit(".csv.gz"))


def arrow_uri(path: str) -> str:
    """A path as Spark writes it, in the form that Arrow's file systems read.

    'file:/x' becomes 'file:///x', and the 's3a' and 's3n' schemes become 's3'; all other
    paths stay as they are.
    """
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:") :]
    if path.startswith(("s3a://", "s3n://")):
        return "s3://" + path[len("s3a://") :]
    return path
