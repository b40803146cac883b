"""Pack many small files into a few sorted SequenceFiles with Spark, and manage the output."""

from blobpack.operators.sharding import (
    assign_shards,
    parse_keys,
    route_shards,
    sort_shards,
    tag_keys,
)
from blobpack.session import build_session
from blobpack.sources.runs import current_run, read_current
from blobpack.sources.sequencefile_sink import export_sequencefiles
from blobpack.sources.shards import read_shards, write_shards
from blobpack.sources.stores import LIVE, BlobTable, FileStore, Mirror, Store

__all__ = [
    "LIVE",
    "BlobTable",
    "FileStore",
    "Mirror",
    "Store",
    "assign_shards",
    "build_session",
    "current_run",
    "export_sequencefiles",
    "parse_keys",
    "read_current",
    "read_shards",
    "route_shards",
    "sort_shards",
    "tag_keys",
    "write_shards",
]
