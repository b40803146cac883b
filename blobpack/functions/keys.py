"""Record keys (``<uri>_r_<shard>``) and shard file names (``n2-r-00002``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blobpack.functions import ColumnOrName, as_column

# The key tag that readers of packed runs expect.
TAG = "_r_"
TAG_PATTERN = r"_r_([0-9]{1,9})\z"


def tagged_key(uri: ColumnOrName = "uri", shard: ColumnOrName = "shard") -> Column:
    """Build a record key by appending the shard tag to the unmodified URI."""
    return F.concat(uri, F.lit(TAG), as_column(shard).cast("string"))


def uri_from_key(key: ColumnOrName = "record_key") -> Column:
    """Strip the trailing shard tag from the key, if present."""
    return F.regexp_replace(key, TAG_PATTERN, "")


def shard_from_key(key: ColumnOrName = "record_key") -> Column:
    """Return the shard number from the key's trailing tag, or null if it is untagged."""
    return F.nullif(F.regexp_extract(key, TAG_PATTERN, 1), F.lit("")).cast("int")


def shard_file_name(shard: ColumnOrName = "shard") -> Column:
    # Use concat because format_string would create a Java formatter for every record.
    digits = as_column(shard).cast("string")
    padded = F.when(as_column(shard) < 10_000, F.lpad(digits, 5, "0")).otherwise(digits)
    return F.concat(F.lit("n"), digits, F.lit("-r-"), padded)


def file_name_shard(file_name: ColumnOrName = "file_name") -> Column:
    """Return the shard number, or null unless the name exactly matches the shard file format."""
    shard = F.nullif(
        F.regexp_extract(file_name, r"^n([0-9]{1,9})-", 1), F.lit("")
    ).cast("int")
    return F.when(shard_file_name(shard) == as_column(file_name), shard)
