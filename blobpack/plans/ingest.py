"""Ingest listed files into a table, for consumers that need Parquet rather than shards."""

from pyspark.sql import DataFrame

from blobpack.sources.stores import LIVE, FileStore
from blobpack.sources.tables import write_table


def ingest_files(
    entries: DataFrame, folder: str, store: FileStore = LIVE, strict: bool = True
) -> DataFrame:
    """Write each entry with its file's raw ``content`` and return the resulting table.

    If ``strict``, an unreadable entry fails the job with an error naming it; otherwise its content
    is null. Duplicate URIs share a read, and payloads are not shuffled.
    """
    return write_table(store.fetch(entries, strict), folder)
