"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Sufficiently similar sets have overlapping prefixes under any global ordering of shingles. Each
ordering used here sorts rare shingles first but breaks ties differently. The first ordering
generates candidates, and a pair is verified only if it passes the prefix filter under every
ordering (Rong et al., 2013). Shingles are compared by their 64-bit hashes.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobpack.llm import arrays, corpus
from blobpack.llm.components import connected_components
from blobpack.llm.corpus import KEY_COLUMNS, Store
from blobpack.llm.repeats import find_repeated_hashes
from blobpack.operators.joins import hint_by_size, salted_join
from blobpack.session import checkpoint

_SHINGLES_PER_TASK = 1 << 20
# Odd hash multiplier derived from the golden ratio, scaled to 64 bits.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is tokenized on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``width`` words produces one shingle. A text with no words produces none and is never linked.

    Attributes:
        n_orders: Number of global orderings under which a candidate pair's prefixes must overlap.
        block_sets, block_shingles: Target block size, in sets and shingles, for splitting large
            candidate groups. A task loads two blocks at a time. Neither affects the result.
    """

    width: int = 5
    percent: int = 75
    n_orders: int = 3
    block_sets: int = 2048
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1 or self.n_orders < 1:
            raise ValueError(
                "percent must be from 1 to 100, and width and n_orders at least 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``version``, ``n_shingles`` and ``component_id`` for every row.

        ``component_id`` is the smallest id in the row's connected component, or null if the row's
        id is null. Rows with the same id share their links.
        """
        texts = corpus.keyed_texts(docs)
        schema = "doc_id long, version long, n_shingles long, digest binary"
        profiles = checkpoint(corpus.map_texts(texts, self._profile, schema))
        with corpus.scratch_tables(docs.sparkSession) as store:
            canonical, duplicates = _deduplicate_profiles(profiles, store)
            deduped = texts.where("doc_id is not null").join(
                hint_by_size(duplicates), KEY_COLUMNS, "anti"
            )
            sets = store(self._sets_worth_joining(deduped, canonical, store))
            links = self._links(sets, store).union(
                duplicates.select("doc_id", "first_id")
            )
            labels = checkpoint(
                connected_components(links, store).toDF("doc_id", "component_id")
            )
        return salted_join(profiles, labels, ["doc_id"], "left").select(
            *KEY_COLUMNS,
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the smallest id per component, plus all rows with a null id."""
        is_canonical = F.col("doc_id") == F.col("component_id")
        duplicates = (
            self.components(docs)
            .where("doc_id is not null")
            .groupBy("doc_id", is_canonical.alias("is_first"))
            .agg(
                F.count("*").alias("n_rows"), F.collect_set("version").alias("versions")
            )
            .where(~F.col("is_first") | (F.col("n_rows") > 1))
            .select("doc_id", F.explode("versions").alias("version"), "is_first")
        )
        duplicates = checkpoint(duplicates)
        deduped = corpus.join_results(docs, duplicates, "left_anti").select("row")
        if not (canonical_versions := duplicates.where("is_first")).isEmpty():
            grouped = corpus.join_results(
                docs, canonical_versions, "left_semi"
            ).groupBy("doc_id")
            deduped = deduped.union(
                grouped.agg(F.min_by("row", "version")).drop("doc_id")
            )
        return deduped.select("row.*")

    def _shingle(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        data, bounds = arrays.byte_view(pc.ascii_lower(texts))
        words, bounds = arrays.hash_words(data, bounds, arrays.is_not_space(data))
        n_words = np.diff(bounds)
        # Zero-pad between texts so that a short text still produces one full-width shingle.
        starts = bounds[:-1] + self.width * np.arange(len(texts))
        padded = np.zeros(len(words) + self.width * len(texts), np.uint64)
        padded[arrays.concat_ranges(starts, n_words)] = words
        hashes = padded
        for offset in range(1, self.width):
            hashes = hashes[:-1] * _GOLDEN_RATIO_64 + padded[offset:]
        counts = np.maximum(n_words - self.width + 1, n_words > 0)
        shingles = hashes[arrays.concat_ranges(starts, counts)]
        bounds = arrays.lengths_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        distinct = np.flatnonzero(
            arrays.is_run_start(shingles, arrays.parent_indices(bounds))
        )
        return shingles[distinct], np.searchsorted(distinct, bounds)

    def _profile(self, batch: pa.RecordBatch) -> list:
        shingles, bounds = self._shingle(batch["text"])
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(bounds.tolist())
        ]
        return [batch["doc_id"], batch["version"], np.diff(bounds), digests]

    def _occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        shingles, bounds = self._shingle(texts)
        yield arrays.parent_indices(bounds), shingles

    def _as_sets(self, batch: pa.RecordBatch) -> list:
        shingles, bounds = self._shingle(batch["text"])
        sets = arrays.list_array(shingles.view(np.int64), bounds)
        return [batch["doc_id"], batch["version"], np.diff(bounds), sets]

    def _sets_worth_joining(
        self, texts: DataFrame, canonical: DataFrame, store: Store
    ) -> DataFrame:
        """Build shingle sets, pruning those whose prefix shingles occur in no other set."""
        n_shingles = canonical.agg(F.sum("n_shingles")).first()[0] or 0
        shared = (
            find_repeated_hashes(texts, self._occurrences, n_shingles)
            .groupBy("version")
            .count()
        )
        eligible = canonical.join(shared, "version").where(
            F.col("count") >= self._least_overlap()
        )
        return corpus.map_texts(
            texts.join(
                hint_by_size(store(eligible.select(*KEY_COLUMNS))), KEY_COLUMNS, "semi"
            ),
            self._as_sets,
            "doc_id long, version long, n_shingles long, shingles array<long>",
        ).dropDuplicates(KEY_COLUMNS)

    def _least_overlap(self) -> Column:
        return F.expr(f"(n_shingles * {self.percent} + 99) div 100")

    def _order_by_rarity(self, sets: DataFrame, store: Store) -> DataFrame:
        """Sort each set's shared shingles by the first ordering and list its prefix's group keys.

        A shingle's group key is the smallest id of any document containing it. Near duplicates
        share most shingles, so a set is replicated to a few groups, not once per prefix shingle.
        """
        postings = sets.select(
            *KEY_COLUMNS, "n_shingles", F.explode("shingles").alias("shingle")
        )
        shared = store(
            postings.groupBy("shingle")
            .agg(
                F.log2(F.count("*")).cast("byte").alias("rarity"),
                F.min("doc_id").alias("group"),
            )
            .where(F.col("rarity") > 0)
        )
        ranked = F.sort_array(F.collect_list(F.struct("rarity", "shingle", "group")))
        return (
            salted_join(postings, shared, ["shingle"])
            .groupBy(*KEY_COLUMNS, "n_shingles")
            .agg(ranked.alias("ranked"), F.count("*").alias("n_shared"))
            .withColumn(
                "prefix", (F.col("n_shared") - self._least_overlap() + 1).cast("int")
            )
            .where(F.col("prefix") > 0)
            .withColumn(
                "groups", F.array_distinct(F.slice("ranked.group", 1, "prefix"))
            )
            .withColumns(
                {
                    "shingles": F.col("ranked.shingle"),
                    "rarities": F.col("ranked.rarity"),
                }
            )
            .drop("ranked")
        )

    def _n_blocks(self) -> Column:
        estimates = (
            F.count("*") / self.block_sets,
            F.sum("n_shared") / self.block_shingles,
        )
        return F.least(F.ceil(F.greatest(*estimates)), F.count("*"))

    def _links(self, sets: DataFrame, store: Store) -> DataFrame:
        """Return enough links to connect all similar sets without materializing every pair."""
        ordered = store(self._order_by_rarity(sets, store))
        members = ordered.withColumn("group", F.explode("groups")).drop("groups")
        groups = store(
            members.groupBy("group")
            .agg(self._n_blocks(), F.sum("n_shared"), F.count("*"))
            .toDF("group", "n_blocks", "load", "n_sets")
            .where(F.col("n_sets") > 1)
        )
        max_blocks, n_shingles = groups.agg(F.max("n_blocks"), F.sum("load")).first()
        members = salted_join(members, groups.select("group", "n_blocks"), ["group"])

        # Hash-partition large groups twice with different salts; this links most near duplicates.
        salts = F.explode(F.sequence(F.lit(1), F.least("n_blocks", F.lit(2))))
        block = F.pmod(F.xxhash64("version", "group", "deal"), "n_blocks")
        tiles = members.withColumn("deal", salts).withColumn(
            "tile", F.array("deal", block)
        )
        links = self._link_tiles(
            tiles.withColumn("label", F.col("doc_id")), n_shingles or 0
        )
        if (max_blocks or 1) == 1:
            return links
        labels = connected_components(links, store).toDF("doc_id", "label")
        large_groups = members.where(F.col("n_blocks") > 1).join(
            labels, "doc_id", "left"
        )
        large_groups = large_groups.withColumn("label", F.coalesce("label", "doc_id"))
        return labels.union(self._link_outsiders(large_groups, store))

    def _link_outsiders(self, members: DataFrame, store: Store) -> DataFrame:
        """Compare blocks of sets outside a group's largest component with all its blocks."""
        sizes = members.groupBy("group", "label").count()
        largest = F.max(F.struct("count", "label"))["label"].alias("largest")
        members = salted_join(
            members, store(sizes.groupBy("group").agg(largest)), ["group"]
        )
        outside_largest = F.col("label") != F.col("largest")
        outer_counts = members.where(outside_largest).groupBy("group", "n_blocks")
        outer_counts = store(outer_counts.agg(self._n_blocks().alias("n_outer")))
        n_outer = F.col("n_outer")
        n_total = F.col("n_outer") + F.col("n_blocks")
        block = F.when(outside_largest, F.pmod("version", n_outer))
        block = block.otherwise(n_outer + F.pmod("version", "n_blocks"))
        partners = F.sequence(
            F.lit(0), F.when(outside_largest, n_total).otherwise(n_outer) - 1
        )
        tiles = (
            salted_join(members, outer_counts.drop("n_blocks"), ["group"])
            .withColumn("partner", F.explode(partners))
            .withColumn("tile", F.sort_array(F.array(block, "partner")))
        )
        n_tiles = outer_counts.agg(F.sum(n_outer * n_total)).first()[0] or 0
        return self._link_tiles(tiles, 2 * n_tiles * self.block_shingles)

    def _link_tiles(self, tiles: DataFrame, n_shingles: int) -> DataFrame:
        keys = ["group", "tile"]
        columns = [
            "version",
            "label",
            "n_shingles",
            "n_shared",
            "prefix",
            "shingles",
            "rarities",
        ]
        n_tasks = corpus.estimate_num_tasks(
            tiles.sparkSession, n_shingles, _SHINGLES_PER_TASK
        )
        return corpus.map_groups(
            tiles.select(*keys, *columns),
            keys,
            self._span_tile,
            "a long, b long",
            n_tasks,
        )

    def _span_tile(self, tile: pa.Table) -> list[list[int]]:
        """Return a spanning forest of the links between a tile's labels. Row sets are bitmasks."""
        # Process sets with few unshared shingles first, since they have the most matches.
        tile = tile.sort_by([("prefix", "descending"), ("version", "ascending")])
        labels = tile["label"].to_pylist()
        sizes = tile["n_shingles"].to_pylist()
        shingles, bounds = arrays.list_view(tile["shingles"])
        sets = [frozenset(shingles[a:b].tolist()) for a, b in pairwise(bounds)]
        forest = _UnionFind(labels)
        for row, candidates in enumerate(self._candidates(tile)):
            while candidates := candidates & ~forest.rows_with(row):
                other = (candidates & -candidates).bit_length() - 1
                candidates ^= 1 << other
                min_overlap = (
                    self.percent * (sizes[row] + sizes[other]) / (100 + self.percent)
                )
                left, right = sets[row], sets[other]
                if (
                    min(len(left), len(right)) >= min_overlap
                    and len(left & right) >= min_overlap
                ):
                    forest.link(row, other)
        return [list(forest.parents), list(forest.parents.values())]

    def _candidates(self, tile: pa.Table) -> Iterator[int]:
        """For each row, yield a bitmask of earlier rows passing every ordering's prefix filter."""
        shingles, bounds = arrays.list_view(tile["shingles"])
        rarities = arrays.list_view(tile["rarities"])[0]
        rows = arrays.parent_indices(bounds)
        orderings = [shingles]
        ranks = shingles.view(np.uint64)
        for _ in range(1, self.n_orders):
            ranks = arrays.mix64(ranks + _GOLDEN_RATIO_64)
            orderings.append(shingles[np.lexsort((ranks, rarities, rows))])
        inverted_indexes = [defaultdict(int) for _ in orderings]
        for row, (start, prefix_length) in enumerate(
            zip(bounds, tile["prefix"].to_pylist())
        ):
            row_bit = 1 << row
            candidates = row_bit - 1
            for ordered, postings in zip(orderings, inverted_indexes):
                overlap_mask = 0
                for shingle in ordered[start : start + prefix_length].tolist():
                    overlap_mask |= postings[shingle]
                    postings[shingle] |= row_bit
                candidates &= overlap_mask
            yield candidates


class _UnionFind:
    """Union-find over the labels of a tile's rows."""

    def __init__(self, labels: list[int]) -> None:
        self.parents: dict[int, int] = {}
        self._labels = labels
        self._rows = defaultdict(int)
        for row, label in enumerate(labels):
            self._rows[label] |= 1 << row

    def rows_with(self, row: int) -> int:
        return self._rows[self._root(row)]

    def link(self, row: int, other: int) -> None:
        root, child = sorted((self._root(row), self._root(other)))
        self.parents[child] = root
        self._rows[root] |= self._rows.pop(child)

    def _root(self, row: int) -> int:
        while self._labels[row] in self.parents:
            self._labels[row] = self.parents[self._labels[row]]
        return self._labels[row]


def _deduplicate_profiles(
    profiles: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return a canonical document per shingle set, and duplicates mapped to it by ``first_id``."""
    sets = profiles.where("doc_id is not null and n_shingles > 0")
    first_doc = F.min(F.struct(*KEY_COLUMNS, "n_shingles")).alias("first")
    canonical = store(sets.groupBy("digest").agg(first_doc))
    is_canonical = (F.col("doc_id") == F.col("first.doc_id")) & (
        F.col("version") == F.col("first.version")
    )
    duplicates = salted_join(sets, canonical, ["digest"]).where(~is_canonical)
    duplicates = store(
        duplicates.select(*KEY_COLUMNS, F.col("first.doc_id").alias("first_id"))
    )
    return canonical.select("first.*"), duplicates
