"""Resolve inputs for, plan and execute a queue of pack requests.

All requests are processed together using joins, with no per-request loop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.functions.lines import count_entries
from blobpack.functions.payloads import payload_size
from blobpack.functions.times import run_folder
from blobpack.functions.uris import (
    parent_folder,
    join_path,
    basename,
    with_trailing_slash,
)
from blobpack.operators.joins import salted_join
from blobpack.operators.numbering import running_total
from blobpack.operators.sharding import deal
from blobpack.plans.entries import explode_manifest_bodies, visible_manifests
from blobpack.session import checkpoint, hot_key_threshold, parallelism
from blobpack.sources import runs
from blobpack.sources.files import write_texts
from blobpack.sources.shards import read_runs, write_runs
from blobpack.sources.stores import LIVE, FileStore, Store
from blobpack.sources.tasks import map_files

INVALID = "invalid"
EXISTS = "exists"
NO_INPUT = "no_input"
UNREADABLE = "unreadable"
DONE = "done"

_ENTRIES_PER_CHUNK = 1000
_MANIFESTS_PER_CHUNK = 50
# Maximum length of the infix used as a join key; LIKE checks the rest of a longer infix.
_INFIX_CHARS = 12
# Marker file in a run's folder that identifies the request that started the run.
_REQUEST_MARKER = "_request"


def is_valid() -> Column:
    """Check that a request has inputs, a base path, a shard count and ``approx_count >= 0``."""
    has_required = (
        (F.size("inputs") > 0)
        & (F.col("base_path") != "")
        & (F.col("approx_count") >= 0)
    )
    return F.coalesce(has_required & F.col("num_shards").isNotNull(), F.lit(False))


def resolve_inputs(requests: DataFrame, manifests: DataFrame) -> DataFrame:
    """Resolve request inputs to manifests: ``request_id, input_no, manifest_path, n_entries``.

    An input is a glob pattern if its last path segment contains ``*``. Otherwise it matches the
    manifest at that path or, failing that, the manifests directly in that folder. Inputs are
    deduplicated per request. An unmatched input produces a row with a null ``manifest_path``.

    Each input's manifests are joined in chunks, so expanding a large folder referenced by many
    requests is spread across many tasks.
    """
    inputs = _distinct_inputs(requests)
    chunk_size = min(_MANIFESTS_PER_CHUNK, hot_key_threshold(requests.sparkSession))
    matched = checkpoint(_match_manifests(inputs, manifests))
    chunk_counts = checkpoint(
        matched.groupBy("input").agg(
            F.ceil(F.count("*") / chunk_size).alias("n_pieces")
        )
    )
    chunk_id = F.pmod(F.xxhash64("manifest_path"), "n_pieces")
    all_chunk_ids = F.explode_outer(F.sequence(F.lit(0), F.col("n_pieces") - 1))
    manifest_chunks = (
        salted_join(matched, chunk_counts, ["input"])
        .withColumn("piece", chunk_id)
        .drop("n_pieces")
    )
    input_chunks = salted_join(inputs, chunk_counts, ["input"], "left").withColumn(
        "piece", all_chunk_ids
    )
    resolved = salted_join(
        input_chunks,
        manifest_chunks,
        ["input", "piece"],
        "left",
        fan_out=_ENTRIES_PER_CHUNK,
    )
    return resolved.drop("input", "piece", "n_pieces")


def _distinct_inputs(requests: DataFrame) -> DataFrame:
    return checkpoint(
        requests.select("request_id", F.posexplode("inputs").alias("input_no", "input"))
        .groupBy("request_id", "input")
        .agg(F.min("input_no").alias("input_no"))
    )


def _match_manifests(inputs: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return ``input, manifest_path, n_entries`` for each distinct input and matching manifest."""
    manifest_index = checkpoint(
        visible_manifests(manifests).select(
            "manifest_path",
            parent_folder("manifest_path").alias("folder"),
            count_entries().cast("long").alias("n_entries"),
        )
    )
    unique_inputs = inputs.where(F.col("input") != "").select("input").distinct()
    is_pattern = basename("input").contains("*")
    is_exact_match = (F.col("input") == F.col("manifest_path")) & ~is_pattern
    # Treat a folder as the glob pattern <folder>/*.
    as_pattern = F.when(is_pattern, F.col("input")).otherwise(
        join_path("input", F.lit("*"))
    )
    patterns = unique_inputs.join(
        manifest_index, is_exact_match, "left_anti"
    ).withColumn("pattern", as_pattern)
    exact_matches = unique_inputs.join(manifest_index, is_exact_match).drop("folder")
    pattern_matches = _pattern_candidates(checkpoint(patterns), manifest_index).where(
        F.like("name", "like")
    )
    return exact_matches.unionByName(pattern_matches.select(exact_matches.columns))


def _pattern_candidates(inputs: DataFrame, manifest_index: DataFrame) -> DataFrame:
    """Pair each pattern (``like``) with the candidate file names (``name``) in its folder.

    The join keys are the prefix before the first ``*``, the suffix after the last, and the start
    of the longest infix between two wildcards. Substrings are extracted from each name for every
    combination of key lengths used in the folder, so a pattern joins only names matching all three.
    """
    pattern, name = basename("pattern"), F.col("name")
    infixes = F.regexp_extract_all(pattern, F.lit(r"\*([^*]+)(?=\*)"))
    by_length = F.transform(
        infixes, lambda infix: F.struct(F.length(infix), infix.alias("text"))
    )
    longest_infix = F.coalesce(F.array_max(by_length)["text"], F.lit(""))
    patterns = inputs.select(
        "input",
        parent_folder("pattern").alias("folder"),
        F.substring_index(pattern, "*", 1).alias("head"),
        F.substring(longest_infix, 1, _INFIX_CHARS).alias("middle"),
        F.substring_index(pattern, "*", -1).alias("tail"),
        F.translate(F.regexp_replace(pattern, r"[\\%_]", r"\\$0"), "*", "%").alias(
            "like"
        ),
    )
    join_keys = ["head", "middle", "tail"]
    key_lengths = patterns.select(
        "folder", *(F.length(key).alias(f"n_{key}") for key in join_keys)
    )
    n_head, n_middle, n_tail = (F.col(f"n_{key}") for key in join_keys)
    max_offset = F.length(name) - n_head - n_middle - n_tail
    offsets = F.sequence(F.lit(0), F.when(n_middle > 0, max_offset).otherwise(0))
    ngrams = F.transform(
        offsets, lambda offset: F.substr(name, n_head + offset + 1, n_middle)
    )
    keyed_names = (
        salted_join(manifest_index, key_lengths.distinct(), ["folder"])
        .withColumn("name", basename("manifest_path"))
        .where(max_offset >= 0)
        .withColumns({"head": F.left(name, n_head), "tail": F.right(name, n_tail)})
        .withColumn("middle", F.explode(F.array_distinct(ngrams)))
    )
    return salted_join(keyed_names, patterns, ["folder", *join_keys])


def request_entries(resolved: DataFrame, manifests: DataFrame) -> DataFrame:
    """Concatenate the resolved manifests' entries: ``request_id, seq, manifest_path, uri``.

    Only manifests are sorted, never their entries. Entries are joined in chunks to avoid skew
    from large manifests or manifests read by many requests. Extra columns in ``resolved`` are
    passed through.
    """
    chunk_size = min(_ENTRIES_PER_CHUNK, hot_key_threshold(resolved.sparkSession))
    manifest_offsets = running_total(
        resolved.where(F.col("n_entries") > 0),
        name="seq",
        weight="n_entries",
        group_by=["request_id"],
        order_by=["input_no", "manifest_path"],
    )
    last_chunk_id = F.expr(f"(n_entries - 1) div {chunk_size}")
    chunks = manifest_offsets.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_chunk_id))
    )
    entries = explode_manifest_bodies(manifests).withColumn(
        "piece", F.expr(f"entry_no div {chunk_size}")
    )
    return (
        salted_join(chunks, entries, ["manifest_path", "piece"], fan_out=chunk_size)
        .withColumn("seq", F.col("seq") + F.col("entry_no"))
        .drop("input_no", "n_entries", "piece", "entry_no")
    )


def plan_requests(requests: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compute each valid request's shard and batch layout from its actual entry count."""
    valid_requests = requests.where(is_valid())
    inputs = _distinct_inputs(valid_requests)
    count_cols = ["n_manifests", "n_entries"]
    matched = _match_manifests(inputs, manifests)
    input_totals = matched.groupBy("input").agg(F.count("*"), F.sum("n_entries"))
    request_totals = (
        salted_join(inputs, input_totals.toDF("input", *count_cols), ["input"], "left")
        .groupBy("request_id")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
    )
    return (
        valid_requests.join(request_totals, "request_id")
        .withColumn("shards", F.greatest("num_shards", F.lit(1)))
        .withColumn("batch_size", F.expr("approx_count div shards + 1"))
        .select(
            "request_id",
            "shards",
            "batch_size",
            "n_manifests",
            "n_entries",
            F.expr("(n_entries + batch_size - 1) div batch_size").alias("n_batches"),
            F.least("shards", "n_entries").cast("int").alias("n_files"),
            F.expr("(n_entries + shards - 1) div shards").alias("max_shard_records"),
        )
    )


def pack_requests(
    requests: DataFrame, manifests: DataFrame, store: Store, bases: FileStore = LIVE
) -> DataFrame:
    """Pack each request, all or nothing, as if they ran sequentially in submission order.

    All requests are evaluated before any writes. A request's ``status`` is the first that applies:
    ``invalid``, ``exists`` (an earlier request created the run, or another writer started it),
    ``no_input``, ``unreadable`` or ``done``. Each base's pointer is set to its last ``done`` run.

    Returns ``request_id, status, base_path, run_path`` and ``run``, the run's location in
    ``bases``. Retrying after a failure writes the unfinished runs, and ``repair_pointers``
    updates any pointer that lags behind a finished run.
    """
    valid_requests = requests.where(is_valid())
    resolved = checkpoint(resolve_inputs(valid_requests, manifests))
    evaluated = checkpoint(
        _resolve_run_conflicts(
            _evaluate_requests(valid_requests, resolved, manifests, store, bases)
        )
    )
    accepted = evaluated.where(F.col("status") == DONE)

    write_texts(accepted, join_path("run", F.lit(_REQUEST_MARKER)), "note")
    accepted_inputs = salted_join(
        resolved, accepted.select("request_id", "run", "num_shards"), ["request_id"]
    )
    records = deal(request_entries(accepted_inputs, manifests), "num_shards")
    write_runs(checkpoint(records.drop("manifest_path", "num_shards")), "run", store)
    latest = accepted.groupBy("base_path").agg(
        F.max("turn")["request_id"].alias("request_id")
    )
    flagged = accepted.join(
        latest.select("request_id", F.lit(True).alias("last")), "request_id", "left"
    )
    runs.publish_runs(flagged, as_current=F.col("last").isNotNull())

    invalid_requests = requests.where(~is_valid()).select(
        "request_id", F.lit(INVALID).alias("status")
    )
    return evaluated.select(
        "request_id", "status", "base_path", "run_path", "run"
    ).unionByName(invalid_requests, allowMissingColumns=True)


def verify_outcomes(outcomes: DataFrame) -> DataFrame:
    """Read back each ``done`` run and add its file, record and byte counts and ``is_current``."""
    completed = outcomes.where(F.col("status") == DONE).select("request_id", "run")
    run_sizes = (
        read_runs(completed.withColumnRenamed("run", "path"), positions=False)
        .groupBy("request_id")
        .agg(
            F.count_distinct("file_name").cast("int").alias("n_files"),
            F.count("*").alias("n_records"),
            F.sum(payload_size()).alias("n_bytes"),
        )
    )
    count_cols = ["n_files", "n_records", "n_bytes"]
    run_stats = (
        runs.read_pointers(completed, parent_folder("run"), "pointer")
        .join(run_sizes, "request_id", "left")
        .select(
            "request_id",
            *count_cols,
            (F.col("pointer") == F.col("run")).alias("is_current"),
        )
        .fillna(0, count_cols)
    )
    return (
        outcomes.select("request_id", "status", "run_path")
        .join(run_stats, "request_id", "left")
        .fillna(False, ["is_current"])
    )


def _evaluate_requests(
    valid_requests: DataFrame,
    resolved: DataFrame,
    manifests: DataFrame,
    store: Store,
    bases: FileStore,
) -> DataFrame:
    """Compute each valid request's status, ignoring conflicts with other queued requests."""
    requested_manifests = manifests.join(
        resolved.select("manifest_path").distinct(), "manifest_path", "semi"
    )
    faulty_manifests = (
        store.measure(explode_manifest_bodies(requested_manifests))
        .where(F.col("n_bytes").isNull())
        .select("manifest_path", F.lit(True).alias("faulty"))
        .distinct()
    )
    status = (
        F.when(F.bool_or(F.col("manifest_path").isNull()), NO_INPUT)
        .when(F.bool_or("faulty"), UNREADABLE)
        .otherwise(DONE)
    )
    statuses = (
        salted_join(resolved, faulty_manifests, ["manifest_path"], "left")
        .groupBy("request_id")
        .agg(status.alias("status"))
    )
    targets = valid_requests.withColumn(
        "base_path", with_trailing_slash("base_path")
    ).select(
        "request_id",
        "submitted_at",
        "num_shards",
        "base_path",
        F.concat("base_path", run_folder("submitted_at")).alias("run_path"),
        join_path(bases.locate("base_path"), run_folder("submitted_at")).alias("run"),
        F.to_json(F.struct("request_id", "inputs", "num_shards")).alias("note"),
    )
    repartitioned = targets.repartition(parallelism(valid_requests.sparkSession))
    return (
        map_files(
            repartitioned,
            _check_run_occupied,
            ["run", "note"],
            "run string, note string, taken boolean",
        )
        .join(statuses, "request_id")
        .withColumn("status", F.when(F.col("taken"), EXISTS).otherwise(F.col("status")))
        .withColumn("turn", F.struct("submitted_at", "request_id"))
    )


def _check_run_occupied(run: str, note: str) -> tuple[str, str, bool]:
    """Check if a run is finished or was started by another writer, ignoring temporary dotfiles."""
    is_started = any(
        not child.base_name.startswith(".") for child in storage.list_folder(run)
    )
    has_other_owner = (
        is_started and storage.read_text(storage.join(run, _REQUEST_MARKER)) != note
    )
    return run, note, has_other_owner or runs.is_finished(run)


def _resolve_run_conflicts(evaluated: DataFrame) -> DataFrame:
    """Assign each run to its earliest ``done`` request and mark later requests as ``exists``."""
    evaluated = checkpoint(evaluated)
    owners = (
        evaluated.where(F.col("status") == DONE)
        .groupBy("run_path")
        .agg(F.min("turn").alias("owner"))
    )
    status = F.when(F.col("turn") > F.col("owner"), EXISTS).otherwise(F.col("status"))
    return salted_join(evaluated, owners, ["run_path"], "left").withColumn(
        "status", status
    )
