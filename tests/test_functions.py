from bisect import bisect_right
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from blobpack.functions import keys, floor_index, lines, times, uris
from blobpack.functions.images import size_tag, with_image_size
from tests.support import images
from tests.support.compare import collect_rows
from tests.support.fixtures import settings


def assert_function_outputs(spark, function, cases, dtype="string"):
    df = spark.createDataFrame([(value,) for value in cases], f"value {dtype}")
    assert [row[0] for row in collect_rows(df.select(function("value")))] == list(
        cases.values()
    )


def test_parses_only_last_shard_suffix_of_key(spark):
    cases = {
        "a.jpg_r_3": ("a.jpg", 3),
        "a_r_b_r_2": ("a_r_b", 2),
        "x_r_r_1": ("x_r", 1),
        "a_r_1_r_007": ("a_r_1", 7),
        "_r_999999999": ("", 999_999_999),
        "two\nlines_r_4": ("two\nlines", 4),
    }
    unsuffixed_keys = [
        "",
        "a_r_",
        "a_r_-1",
        "a_R_1",
        "a_r_1234567890",
        "a_r_1\n",
        "a_r_\u0663",
    ]
    cases |= {key: (key, None) for key in unsuffixed_keys}
    assert_function_outputs(
        spark,
        lambda key: F.struct(keys.uri_from_key(key), keys.shard_from_key(key)),
        cases,
    )


def test_shard_file_names_are_zero_padded_without_truncation(spark):
    names = {0: "n0-r-00000", 27: "n27-r-00027", 99_999: "n99999-r-99999"}
    names[123_456] = "n123456-r-123456"
    assert_function_outputs(spark, keys.shard_file_name, names, "int")
    assert_function_outputs(
        spark, keys.file_name_shard, {name: shard for shard, name in names.items()}
    )
    invalid_names = [
        "n2-r-00003",
        "n02-r-00002",
        "n2-r-2",
        "n2-r-00002.copy",
        "part-r-00002",
        "",
    ]
    assert_function_outputs(spark, keys.file_name_shard, dict.fromkeys(invalid_names))


def test_store_of_returns_scheme_and_authority_verbatim(spark):
    cases = {
        "HDFS://nn:1/a": "HDFS://nn:1",
        "file:///a": "file://",
        "s3a://b": "s3a://b",
    }
    cases |= dict.fromkeys(["/a", "file:/a", " s3://b/c", ""], "default")
    assert_function_outputs(spark, uris.store_of, cases)


def test_folders_of_returns_parent_directories_within_store(spark):
    cases = {
        "file:///a/b.jpg": ("file:///", "file:///a/"),
        "/a//b/": ("/", "/a/", "/a//", "/a//b/"),
        "a/b": ("a/",),
        "hdfs://nn": (),
        "bare": (),
    }
    assert_function_outputs(spark, uris.folders_of, cases)


def test_entries_of_returns_non_empty_lines_untrimmed(spark):
    cases = {
        "a\nb\r\nc\rd": ("a", "b", "c", "d"),
        lines.BOM + "a\n" + lines.BOM + "b\n": ("a", lines.BOM + "b"),
        "\n\n # not a comment \n": (" # not a comment ",),
        lines.BOM: (),
    }
    assert_function_outputs(spark, lines.entries_of, cases)


def test_run_time_parses_as_utc_and_returns_null_if_invalid(spark, spread_out):
    cases = {"IToSeq29022024235959": datetime(2024, 2, 29, 23, 59, 59)}
    invalid_times = [
        "29022025000000",
        "31112025000000",
        "01012025240000",
        "01012025000060",
    ]
    invalid_times += ["0101202500000", "01010000000000"]
    assert_function_outputs(
        spark,
        times.run_time,
        cases | dict.fromkeys("IToSeq" + digits for digits in invalid_times),
    )


def test_date_functions_use_utc_regardless_of_session_time_zone(spark, spread_out):
    timestamp = datetime(1969, 12, 31, 23, 50, 7, 999_999, tzinfo=UTC)
    assert_function_outputs(
        spark, times.run_folder, {timestamp: "IToSeq31121969235007"}, "timestamp"
    )
    assert_function_outputs(
        spark, times.utc_date, {timestamp: date(1969, 12, 31)}, "timestamp"
    )
    assert_function_outputs(
        spark, times.utc_hour, {timestamp: datetime(1969, 12, 31, 23)}, "timestamp"
    )


def test_adding_one_day_adds_24_hours_across_dst_transition(spark):
    cases = {datetime(2025, 3, 29, 12, tzinfo=UTC): datetime(2025, 3, 30, 12)}
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert_function_outputs(
            spark,
            lambda ts: times.add_duration(ts, timedelta(days=1)),
            cases,
            "timestamp",
        )


def test_sanitizes_empty_traversal_and_overlong_path_segments(spark):
    cases = {
        "": "/",
        "/": "/",
        "a/b/": "/a/b/",
        "/a///b/": "/a/-/-/b/",
        "../.c:d/": "/-../-.c-d/",
    }
    assert_function_outputs(spark, uris.harmless_folder, cases)
    assert_function_outputs(
        spark,
        lambda path: F.octet_length(uris.harmless_folder(path)),
        {"\U0001f600" * 99: 195},
    )


@pytest.mark.parametrize("borders", ["", "b", "bd", "bdfh", '\0"\\bdf\U0001f600'])
def test_binary_search_matches_bisect(spark, borders):
    texts = ["", "\0", *"abcdefghi", "\N{FULLWIDTH TILDE}", "\U0001f600!"]
    cases = {text: bisect_right(borders, text) - 1 for text in texts}
    assert_function_outputs(spark, lambda text: floor_index(list(borders), text), cases)


def test_parses_image_size_from_header_only(spark):
    # The headers are synthetic; the later ones are deliberately truncated or malformed.
    thumbnail = images.make_jpeg_segment(0xE1, images.jpeg(6, 8))
    tables_and_fill = images.make_jpeg_segment(0xC4, bytes(9)) + b"\xff\xff\xd0"
    cases = {
        images.png(3, 2**32 - 1): ("png", "@@3X4294967295@@"),
        images.gif(7, 300): ("gif", "@@7X300@@"),
        images.bmp(-(2**31), -9): ("bmp", "@@2147483648X9@@"),
        images.jpeg(480, 640, thumbnail): ("jpeg", "@@480X640@@"),
        images.jpeg(2, 65535, tables_and_fill, marker=0xC2): ("jpeg", "@@2X65535@@"),
        images.jpeg(0, 5)[:11]: ("jpeg", "@@0X5@@"),
        images.jpeg(4, 5)[:10]: ("jpeg", ""),
        images.jpeg(4, 5, images.make_jpeg_segment(0xDA, b"")): ("jpeg", ""),
        images.png(1, 1)[:-1]: ("png", ""),
        images.png(1, 1).replace(b"IHDR", b"IDAT"): ("png", ""),
        images.gif(1, 1)[:-1]: ("gif", ""),
        images.bmp(1, 1, header_length=12): ("bmp", ""),
        b"GIF88a....": (None, ""),
        b"\xff\xd8": (None, ""),
        b"": (None, ""),
    }
    df = spark.createDataFrame([(data,) for data in cases], "content binary")
    assert collect_rows(with_image_size(df).select("format", size_tag())) == list(
        cases.values()
    )
