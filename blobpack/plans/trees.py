"""Pack entire directory trees without a manifest."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobpack.operators.numbering import number_rows_by_group
from blobpack.operators.sharding import deal
from blobpack.session import checkpoint
from blobpack.sources import runs
from blobpack.sources.files import list_files
from blobpack.sources.shards import write_runs
from blobpack.sources.stores import LIVE, FileStore


def pack_trees(
    trees: DataFrame,
    num_shards: int,
    run_time: datetime | None = None,
    store: FileStore = LIVE,
) -> None:
    """Pack every file under each row's ``root`` into a new run in its ``base``, and publish it.

    Files, including empty and hidden ones, are assigned to shards round-robin in URI order. Trees
    with the same base share a run. If the trees are in a mirror, pass it as ``store`` to key the
    records by their original URIs.
    """
    run = runs.run_path_column(LIVE.locate("base"), run_time)
    trees = checkpoint(
        trees.select(run.alias("run"), LIVE.locate("root").alias("path"))
    )
    with runs.new_runs(
        trees.select("run", F.lit(num_shards).alias("num_shards")).distinct()
    ):
        files = store.identify(list_files(trees, recursive=True)).select("run", "uri")
        write_runs(
            deal(number_rows_by_group(files, ["run"], ["uri"]), num_shards),
            "run",
            store,
        )
