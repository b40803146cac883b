"""Check queries with no SQL equivalent against Python reference models and guaranteed bounds."""

import math
import re
from collections import Counter, defaultdict

from blobpack.queries import imports, inventory, packing, preflight
from tests.support import images, shards
from tests.support.compare import (
    assert_rows_equal,
    collect_rows,
    get_size_and_md5,
    read_table_rows,
)


def get_readable_files(tables):
    rows = read_table_rows(tables, "blobs")
    return {row["uri"]: row["content"] for row in rows if row["content"] is not None}


def get_store(uri):
    match = re.match(r"[A-Za-z0-9]+://[^/]*", uri)
    return match[0] if match else "default"


def test_export_preserves_keys_and_content(spark, tables):
    result_df = packing.sequencefile_write(spark, tables).drop("file_name")
    assert_rows_equal(
        result_df,
        [
            (uri, *get_size_and_md5(data))
            for uri, data in get_readable_files(tables).items()
        ],
    )


def test_byte_balanced_shards_differ_by_at_most_their_largest_file(spark, tables):
    result_df = packing.pack_byte_balanced(spark, tables)
    files = get_readable_files(tables)
    assert_rows_equal(
        result_df.drop("shard"),
        [(uri, *get_size_and_md5(data)) for uri, data in files.items()],
    )

    sizes_by_shard = {shard: [0] for shard in range(32)}
    for shard, n_bytes in collect_rows(result_df.select("shard", "n_bytes")):
        sizes_by_shard[shard].append(n_bytes)
    min_shard_bytes = min(map(sum, sizes_by_shard.values()))
    assert all(
        sum(sizes) - max(sizes) <= min_shard_bytes for sizes in sizes_by_shard.values()
    )


def test_sorted_ranges_are_disjoint_balanced_and_contiguous(spark, tables):
    rows = sorted(
        packing.pack_sorted_ranges(spark, tables).collect(), key=lambda row: row[1:3]
    )
    files = get_readable_files(tables)
    expected = [(uri, *get_size_and_md5(files[uri])) for uri in sorted(files)]
    assert [(row.record_key, row.n_bytes, row.content_md5) for row in rows] == expected

    row_counts = Counter(row.shard for row in rows)
    assert sorted(row_counts) == list(range(32))
    assert max(row_counts.values()) - min(row_counts.values()) <= 1
    assert [row.pos for row in rows] == [
        pos for s in range(32) for pos in range(row_counts[s])
    ]


def test_image_keys_include_dimensions_from_header(spark, tables):
    expected = []
    for seq, (uri, data) in enumerate(sorted(get_readable_files(tables).items())):
        image_format, height, width = images.parse_image_metadata(data)
        size_tag = "" if height is None else f"@@{height}X{width}@@"
        shard = seq % 32
        key = f"{uri}{size_tag}_r_{shard}"
        file_name = f"n{shard}-r-{shard:05d}"
        expected.append(
            (
                uri,
                key,
                file_name,
                image_format,
                height,
                width,
                get_size_and_md5(data)[1],
            )
        )
    assert_rows_equal(packing.pack_image_size_tags(spark, tables), expected)


def test_distinct_file_estimate_is_within_five_percent(spark, tables):
    groups = defaultdict(list)
    for line in read_table_rows(tables, "manifest_lines"):
        if line["uri"]:
            day = (
                line["listed_at"].date().isoformat() if line["listed_at"] else "unknown"
            )
            for store in (get_store(line["uri"]), "all"):
                groups[store, day].append(line["uri"])
                groups[store, "all"].append(line["uri"])

    rows = collect_rows(preflight.distinct_file_estimate(spark, tables))
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for store, day, n_entries, approx_files in rows:
        n_files = len(set(groups[store, day]))
        assert n_entries == len(groups[store, day])
        assert abs(approx_files - n_files) <= max(2, 0.05 * n_files)


def test_size_quantile_rank_error_is_within_half_a_percent(spark, tables):
    groups = defaultdict(list)
    for uri, data in get_readable_files(tables).items():
        groups[get_store(uri)].append(len(data))
        groups["all"].append(len(data))

    rows = collect_rows(inventory.file_size_quantiles(spark, tables))
    assert sorted(row[0] for row in rows) == sorted(groups)
    for store, n_files, n_bytes, max_bytes, *quantiles in rows:
        sizes = sorted(groups[store])
        assert (n_files, n_bytes, max_bytes) == (len(sizes), sum(sizes), sizes[-1])
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = max(math.floor((probability - 0.005) * n_files), 1)
            assert (
                value
                in sizes[min_rank - 1 : math.ceil((probability + 0.005) * n_files)]
            )


def test_offset_index_points_at_each_payload(spark, tables):
    expected = [
        (
            path,
            record_offset,
            re.sub(r"_r_[0-9]{1,9}\Z", "", key),
            payload_offset,
            len(payload),
        )
        for path, file in shards.parse_shard_files(tables).items()
        if file.status == "intact"
        for record_offset, key, payload_offset, payload in file.records
    ]
    assert_rows_equal(imports.shard_offset_index(spark, tables), expected)


def test_salvage_reports_every_file(spark, tables):
    expected = [
        (path, *file.report())
        for path, file in shards.parse_shard_files(tables).items()
    ]
    assert_rows_equal(imports.shard_salvage(spark, tables), expected)
