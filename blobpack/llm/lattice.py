"""Segment words into pieces by Viterbi decoding over a lattice built with DataFrame operations.

A path is an integer array: its cost, followed by a marker for each piece. The best path is the
lexicographically smallest array. For a unigram model the cost is the negated sum of scores. For BPE
it is the sorted list of all merges within the pieces. The smallest list contains the earliest merge
available to any path, then the earliest that is still possible, and so on. This matches the greedy
order of BPE, so the same fold reproduces the model's ids exactly. Markers sort after all merges, so
an additional merge makes a path compare smaller.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobpack.functions import long_array
from blobpack.llm.piece_model import MARK, NO_PIECE, POSITION_UNIT, PieceModel
from blobpack.operators.joins import hint_by_size


def segment_words(words: DataFrame, pieces: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` to distinct rows with a ``word``, using the stored piece table ``pieces``.

    If the input is already partitioned by word, lattice edges are never shuffled. Characters not
    covered by a piece on the best path use byte fallback.
    """
    max_length = max(
        len(model.surfaces[piece_id].decode()) for piece_id in model.scores
    )
    start = F.col("start")
    end = F.col("end")
    length = F.length("word")
    is_character = end - start == 1
    has_cost = F.size("path") > 1
    marker = MARK + end.cast("long") * POSITION_UNIT + F.coalesce("id", F.lit(NO_PIECE))
    character = F.when(is_character, marker)
    edge = F.when(has_cost, F.struct(start, end, "path"))
    return (
        words.withColumn("start", F.explode(F.sequence(F.lit(0), length - 1)))
        .withColumn(
            "end", F.explode(F.sequence(start + 1, F.least(start + max_length, length)))
        )
        .withColumn("piece", F.substring("word", start + 1, end - start))
        .join(hint_by_size(pieces), "piece", "left")
        .where(is_character | has_cost)
        # Generator arguments use codegen, whereas collect_list arguments would be interpreted.
        .select(
            *words.columns,
            F.stack(F.lit(1), character, edge).alias("character", "edge")
        )
        .groupBy(words.columns)
        .agg(
            F.collect_list("character").alias("characters"),
            F.collect_list("edge").alias("edges"),
        )
        .select(*words.columns, _path_to_ids(_best_path(model), model).alias("ids"))
    )


def _best_path(model: PieceModel) -> Column:
    """Run Viterbi over a word's characters, tracking the best path to each position.

    Spark interprets lambdas, so every array they build is expensive. A single character contains no
    merge, so under BPE its marker is appended to the path without sorting.
    """
    is_bpe = model.is_bpe

    def extend_unigram(prefix: Column, cost: Column | int, marker: Column) -> Column:
        markers = F.array_append(F.slice(prefix, 2, F.size(prefix)), marker)
        return F.array_prepend(markers, prefix[0] + cost)

    def add_character(prefix: Column, marker: Column) -> Column:
        return (
            F.array_append(prefix, marker)
            if is_bpe
            else extend_unigram(prefix, model.unknown_cost, marker)
        )

    def add_edge(best_paths: Column, edge: Column) -> Column:
        prefix = best_paths[edge["start"]]
        path = edge["path"]
        shift = edge["start"].cast("long") * POSITION_UNIT
        if is_bpe:
            return F.sort_array(
                F.concat(prefix, F.transform(path, lambda entry: entry + shift))
            )
        return extend_unigram(prefix, path[0], path[1] + shift)

    def step(best_paths: Column, marker: Column) -> Column:
        in_edges = F.filter("edges", lambda edge: edge["end"] == F.size(best_paths))
        char_path = add_character(F.element_at(best_paths, -1), marker)
        min_path = F.aggregate(
            in_edges,
            char_path,
            lambda acc, edge: F.least(acc, add_edge(best_paths, edge)),
        )
        return F.array_append(best_paths, min_path)

    initial = F.array(F.array() if is_bpe else F.array(F.lit(0))).cast(
        "array<array<long>>"
    )
    return F.aggregate(
        F.sort_array("characters"), initial, step, lambda acc: F.element_at(acc, -1)
    )


def _path_to_ids(path: Column, model: PieceModel) -> Column:
    byte_ids = long_array(model.byte_ids).cast("array<int>")

    def marker_to_ids(marker: Column) -> Column:
        piece_id = (marker % POSITION_UNIT).cast("int")
        end = ((marker - MARK) / POSITION_UNIT).cast("int")
        hex_bytes = F.regexp_extract_all(
            F.hex(F.substring("word", end, F.lit(1))), F.lit(".."), 0
        )
        fallback_ids = F.transform(
            hex_bytes, lambda byte: byte_ids[F.conv(byte, 16, 10).cast("int")]
        )
        return F.when(piece_id == NO_PIECE, fallback_ids).otherwise(F.array(piece_id))

    return F.flatten(
        F.transform(F.filter(path, lambda entry: entry >= MARK), marker_to_ids)
    )
