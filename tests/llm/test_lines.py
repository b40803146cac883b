"""Test line deduplication against a dictionary-based reference implementation."""

import random
import zlib

from blobpack.llm.lines import apply_bitmaps, drop_lines, build_keep_bitmaps
from blobpack.session import FILE_TASKS
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    table,
    remove_shared_lines,
)
from tests.support.compare import assert_rows_equal
from tests.support.fixtures import settings


def make_corpus():
    rng = random.Random(11)
    frequent_line, *line_pool = [generate_text(rng, 9) for _ in range(60)]
    line_pool += ["x" * 39, "y" * 40, "é" * 39, "É" * 40, "é" * 40, ""] * 2
    perturbations = [
        str,
        str,
        lambda line: f" \x0b{line}\r",
        lambda line: line.replace("ka", "KA"),
    ]

    def sample_line():
        return rng.choice(perturbations)(
            rng.choice([frequent_line, *rng.sample(line_pool, 2)])
        )

    texts = [
        "\n".join(sample_line() for _ in range(rng.randint(1, 12))) for _ in range(70)
    ]
    rows = [*enumerate(texts, -2), *make_edge_case_rows(100)]
    rows += [(-9, f"{frequent_line}\nshort\n" * 300), (200, f"{frequent_line}\n" * 3)]
    return [
        *rows,
        *rows[:5],
        (None, frequent_line),
        (3, f"{frequent_line}\nanother text"),
        *[(300, "z" * 50)] * 6,
    ]


def test_line_dedup_matches_reference(spark, spread_out):
    docs = table(spark, rows := make_corpus())
    with settings(spark, {FILE_TASKS: 23}):
        assert_rows_equal(
            apply_bitmaps(docs, build_keep_bitmaps(docs)), remove_shared_lines(rows)
        )


def test_drop_lines_preserves_columns_and_nulls(spark):
    docs = table(spark, rows := make_corpus())
    deduped_df = drop_lines(docs, build_keep_bitmaps(docs))
    assert deduped_df.columns == docs.columns
    texts = [
        text and result[-1]
        for (_, text), result in zip(rows, remove_shared_lines(rows))
    ]
    expected = [(doc_id, text, "keep") for (doc_id, _), text in zip(rows, texts)]
    assert_rows_equal(deduped_df.select("doc_id", "text", "keep"), expected)


def test_bitmap_is_compressed_and_has_one_bit_per_line(spark):
    docs = table(spark, [(i, "a\n" + "x" * 40 + "\nb" * 7998) for i in range(5)])
    bitmaps = build_keep_bitmaps(docs).collect()
    assert sorted(row.doc_id for row in bitmaps) == [0, 1, 2, 3]
    assert zlib.decompress(bitmaps[0].keep) == b"\xbf" + b"\xff" * 999
    assert len(bitmaps[0].keep) < 30
