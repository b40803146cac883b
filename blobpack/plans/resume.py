"""Packing runs that can be interrupted at any point and resumed."""

import logging
import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.functions import is_in
from blobpack.functions.keys import file_name_shard
from blobpack.operators.numbering import number_rows
from blobpack.operators.sharding import deal, shard_count
from blobpack.plans.entries import LISTING_ORDER
from blobpack.session import qualify_path
from blobpack.sources import runs
from blobpack.sources.shards import list_shards, write_shards
from blobpack.sources.stored_table import StoredTable
from blobpack.sources.stores import Store

_log = logging.getLogger(__name__)


def pack_resumable(
    entries: DataFrame,
    store: Store,
    num_shards: int,
    base: str,
    run_time: datetime,
    *,
    order_by: Sequence[str] = LISTING_ORDER,
    skip_unreadable: bool = False,
    stop_before_shard: int | None = None,
    n_waves: int = 4,
) -> str:
    """Write the missing shards of the run identified by ``run_time`` and return the run's path.

    The first call numbers the entries and saves them in the run's folder. Later calls resume from
    that snapshot, so newly listed entries do not change shard assignments. A shard file gets its
    final name only once complete, so the folder contents alone track progress. The run is
    published once all shards are written, after which further calls are no-ops.

    Args:
        entries: Rows with a ``uri``, assigned to shards round-robin in ``order_by`` order.
        num_shards: Number of shards. Resuming with a different count raises an error.
        skip_unreadable: Skip entries that are unreadable when the run starts.
        stop_before_shard: Defer this shard and all later ones to another call, for runs that do
            not fit in a single maintenance window.
        n_waves: Number of sequential jobs (waves) used to write the shards. A crash loses at most
            the current wave, regardless of how many tasks it has.
    """
    spark = entries.sparkSession
    num_shards = shard_count(num_shards)
    base = qualify_path(spark, base)
    run = storage.join(base, runs.run_name(run_time))
    _init_or_validate_run(run, num_shards)

    if not runs.is_finished(run):
        snapshot = StoredTable(
            spark, storage.join(run, "_entries"), "seq long, uri string"
        )
        if not snapshot.exists():
            listed = entries.select(*order_by, "uri")
            to_pack = store.readable(listed) if skip_unreadable else listed
            snapshot.replace(number_rows(to_pack, order_by))

        shard_limit = (
            num_shards
            if stop_before_shard is None
            else min(stop_before_shard, num_shards)
        )
        sharded = deal(snapshot.read(), num_shards)
        completed_shards = {
            row[0]
            for row in list_shards(spark, run).select(file_name_shard()).collect()
        }
        _log.info("%s has %d of its %d shards", run, len(completed_shards), num_shards)
        n_nonempty_shards = min(shard_limit, sharded.count())
        missing_shards = [
            shard for shard in range(n_nonempty_shards) if shard not in completed_shards
        ]
        shards_per_wave = max(math.ceil(n_nonempty_shards / n_waves), 1)
        for start in range(0, len(missing_shards), shards_per_wave):
            wave_shards = missing_shards[start : start + shards_per_wave]
            write_shards(
                sharded.where(is_in("shard", wave_shards)),
                run,
                store,
                even_shards=num_shards,
            )
        if shard_limit < num_shards:
            return run
        runs.mark_finished(run)
    runs.update_pointer_to_latest(base)
    return run


def _init_or_validate_run(run: str, num_shards: int) -> None:
    shard_count_path = storage.join(run, runs.SHARD_COUNT_FILE)
    stored_count = storage.read_text(shard_count_path)
    if stored_count is None:
        if any(
            not child.base_name.startswith(".") for child in storage.list_folder(run)
        ):
            raise FileExistsError(f"{run} exists and was not begun as a resumable run")
        storage.write_bytes(shard_count_path, str(num_shards).encode())
    elif stored_count != str(num_shards):
        raise ValueError(
            f"{run} was begun with {stored_count} shards and cannot go on with others"
        )
