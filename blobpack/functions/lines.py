"""Parse and validate manifest entries. Each non-empty line is one entry, and is not trimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blobpack.functions import ColumnOrName, as_column

BOM = "\N{BYTE ORDER MARK}"
_ENTRY_PATTERN = r"[^\r\n]+"


def entries_of(body: ColumnOrName = "body") -> Column:
    """Return the entries in order, splitting on LF, CR or CRLF and ignoring a leading BOM."""
    return F.regexp_extract_all(_strip_bom(as_column(body)), F.lit(_ENTRY_PATTERN), 0)


def count_entries(body: ColumnOrName = "body") -> Column:
    return F.regexp_count(_strip_bom(as_column(body)), F.lit(_ENTRY_PATTERN))


def _strip_bom(body: Column) -> Column:
    return F.when(body.startswith(BOM), F.substr(body, F.lit(2))).otherwise(body)


def is_entry(uri: ColumnOrName = "uri") -> Column:
    """Check that a manifest line was decoded (is not null) and is not empty."""
    return as_column(uri).isNotNull() & (as_column(uri) != "")


def is_manifest_safe(uri: ColumnOrName = "uri") -> Column:
    """Check that a URI round-trips unchanged through any line of a manifest."""
    uri = as_column(uri)
    return (
        is_entry(uri) & ~uri.contains("\n") & ~uri.contains("\r") & ~uri.startswith(BOM)
    )
