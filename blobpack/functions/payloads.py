"""Payload sizes and hashes, which let joins and reports avoid shuffling the raw bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blobpack.functions import ColumnOrName


def payload_size(content: ColumnOrName = "content") -> Column:
    return F.octet_length(content).cast("long")


def fingerprint(content: ColumnOrName = "content") -> Column:
    """Return the SHA-256 digest used to compare payloads, since MD5 collisions can be forged."""
    return F.unhex(F.sha2(content, 256))


def payload_summary(content: ColumnOrName = "content") -> list[Column]:
    """Return the ``n_bytes`` and ``content_md5`` columns that summarize a payload in reports."""
    return [payload_size(content).alias("n_bytes"), F.md5(content).alias("content_md5")]
