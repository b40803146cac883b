"""Parse entries from manifests stored in tables, either line by line or as full text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack.functions.lines import entries_of, is_entry
from blobpack.functions.uris import is_hidden
from blobpack.operators.numbering import number_rows

LISTING_ORDER = ["manifest_id", "line_offset"]


def parse_entries(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``manifest_id, line_offset, uri`` and ``extra_cols`` for lines that are entries."""
    return lines.where(is_entry()).select(*LISTING_ORDER, "uri", *extra_cols)


def with_listing_seq(entries: DataFrame) -> DataFrame:
    """Add ``seq``, a row number in listing order across all manifests."""
    return number_rows(entries, LISTING_ORDER)


def visible_manifests(manifests: DataFrame) -> DataFrame:
    """Filter out hidden files, which are drafts rather than manifests."""
    return manifests.where(~is_hidden("manifest_path"))


def explode_manifest_bodies(manifests: DataFrame) -> DataFrame:
    """Explode manifest bodies into one ``manifest_path, entry_no, uri`` row per entry."""
    entries = F.posexplode(entries_of()).alias("entry_no", "uri")
    return visible_manifests(manifests).select("manifest_path", entries)
