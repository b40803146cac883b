"""Small synthetic tables of edge-case rows that are valid under the schemas."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from blobpack.sources.tables import SCHEMAS
from tests.support import images, shards

MIN_LONG = -(2**63)
MAX_LONG = 2**63 - 1
MAX_INT = 2**31 - 1
START_TIME = datetime(2025, 2, 1, tzinfo=UTC)
BOM = "\N{BYTE ORDER MARK}"
HOT_URI = "hdfs://nn:8020/shared/placeholder.png"

LISTABLE_URIS = [
    *[
        HOT_URI,
        "/",
        "/a",
        "/a/",
        "/a/b",
        "/a//b",
        "/a/../a/b",
        "/a/./b",
        "..",
        "../../up",
        "relative",
    ],
    *[
        "/d/B",
        "/d/b",
        "/d/b.jpg",
        "/d/img2",
        "/d/img10",
        "/d/\N{FULLWIDTH TILDE}",
        "/d/\U0001f600",
    ],
    *[
        "/d/caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "/d/cafe\N{COMBINING ACUTE ACCENT}",
        "/d/a\0b",
    ],
    *[
        "/d/x_r",
        "/d/a_r_b",
        "/d/a_r_1",
        "/d/a%20b",
        "/d/a b",
        "/d/a#b?c",
        "/d/a+b",
        "/d/a:b",
        " ",
    ],
    *[
        "/d/_under",
        "/d/.dot",
        "/_d/.e/f",
        "/d/x[1].bin",
        "/d/x1.bin",
        "/d/*",
        "file:///d/x.gz",
    ],
    *[
        "hdfs://nn",
        "hdfs://nn/",
        "HDFS://nn/x",
        "s3a://b//x",
        "a-b://c/d",
        "/d/\N{LINE SEPARATOR}",
    ],
    *["/d/" + "\U0001f600" * 1500 + ".png", "/deep" * 1000],
]
UNLISTABLE_URIS = ["", "/d/two\nlines", "/d/key_r_3\n", "/d/cr\r", BOM + "/d/marked"]
UNREADABLE_URIS = ["/d/locked", "s3a://cold/locked"]
MISSING_URIS = [
    "/d/absent",
    "/d/later",
    "/d",
    "/D/B",
    " /d/b\t",
    "/d/locked ",
    "  ",
    "/z" * 50_000,
]

PAYLOADS = [
    *[
        b"",
        b"",
        b"same",
        b"same",
        b"sane",
        bytes(range(256)),
        b"\x1f\x8b not gzip",
        b"BM",
        b"\xff",
    ],
    *[
        images.png(3, 2**32 - 1),
        images.png(1, 1)[:-1],
        images.gif(7, 300),
        images.bmp(-5, 9),
    ],
    *[
        images.jpeg(480, 640, images.make_jpeg_segment(0xE1, images.jpeg(6, 8))),
        images.jpeg(1, 1)[:9],
    ],
    *[shards.SYNC_MARKER, bytes(4095), bytes(4096)],
]
LARGE_PAYLOADS = {
    "/big/over": bytes(262_145),
    "/big/full": bytes(262_144),
    "/big/half": bytes(131_072),
}

_TEXT_SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "pages": "page_id long, html string",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    runs = _make_packed_runs(rng)
    write_tables(
        output_dir,
        rng,
        blobs=_blobs(rng),
        manifest_lines=_make_manifest_lines(rng),
        manifest_files=_make_manifest_files(rng),
        pack_requests=_make_pack_requests(rng),
        packed_runs=runs,
        run_pointers=_make_run_pointers(),
        shard_records=_make_shard_records(rng, runs),
        shard_files=list(shard_files().items()),
        blob_changes=_changes(rng),
        documents=[
            *[(10, "caf\N{LATIN SMALL LETTER E WITH ACUTE}", "web"), (2, "", "web")],
            *[(-1, "twin", None), (7, "twin", "../x y"), (3, None, "web")],
            *[(n, f"text {n}\r\n", "news") for n in range(100, 120)],
        ],
        pages=[(10, "<p>"), (9, ""), (8, None)],
    )


def write_tables(output_dir: Path, rng: random.Random, **tables: list[tuple]) -> None:
    for name, rows in tables.items():
        rng.shuffle(rows)
        columns = map(str.split, (SCHEMAS | _TEXT_SCHEMAS)[name].split(","))
        arrays = {
            column: pa.array(values, _ARROW_TYPES[dtype])
            for (column, dtype), values in zip(columns, zip(*rows))
        }
        pq.write_table(
            pa.table(arrays), output_dir / f"{name}.parquet", row_group_size=100
        )


def _random_timestamp(rng: random.Random) -> datetime:
    """Draw from a small set of timestamps, so ties and exact window boundaries are common."""
    return START_TIME + timedelta(
        hours=rng.randrange(-2, 140), microseconds=rng.choice([0, 0, 0, -1])
    )


def _random_uri(rng: random.Random) -> str:
    invalid_uris = UNLISTABLE_URIS + UNREADABLE_URIS + MISSING_URIS[:-1]
    return rng.choice(rng.choice([[HOT_URI], LISTABLE_URIS, invalid_uris]))


def _blobs(rng: random.Random) -> list[tuple]:
    uris = LISTABLE_URIS + UNLISTABLE_URIS
    contents = {uri: PAYLOADS[(i + 5) % len(PAYLOADS)] for i, uri in enumerate(uris)}
    contents |= LARGE_PAYLOADS | dict.fromkeys(UNREADABLE_URIS)
    contents |= {
        "/forgotten/a": b"",
        "/forgotten/locked": None,
        "/forgotten/in-draft": b"d",
    }
    return [
        (
            uri,
            content,
            rng.choice(["team-a", "team-b", "", None]),
            rng.choice([START_TIME, None]),
        )
        for uri, content in contents.items()
    ]


def _make_manifest_lines(rng: random.Random) -> list[tuple]:
    rows = [
        (5, 0, MISSING_URIS[-1], datetime(1969, 12, 31, 23, 30, tzinfo=UTC), START_TIME)
    ]
    for manifest_id, n_lines in {
        MIN_LONG: 3,
        -1: 1,
        0: 1,
        1: 260,
        2: 40,
        MAX_LONG: 9,
    }.items():
        for offset in rng.sample([*range(-50, 3000), MAX_LONG], n_lines):
            uri = (
                rng.choice([None, *LARGE_PAYLOADS])
                if rng.random() < 0.08
                else _random_uri(rng)
            )
            listed_at = None if rng.random() < 0.1 else _random_timestamp(rng)
            rows.append((manifest_id, offset, uri, listed_at, _random_timestamp(rng)))
    return rows


def _make_manifest_files(rng: random.Random) -> list[tuple]:
    def make_body(n_lines: int, *extra_lines: str) -> str:
        lines = [
            rng.choice([HOT_URI, "", *LISTABLE_URIS[:-2]]) for _ in range(n_lines)
        ] + list(extra_lines)
        text = "".join(line + rng.choice(["\n", "\r", "\r\n"]) for line in lines)
        return rng.choice(["", BOM]) + text[: rng.choice([None, -1])]

    paths = [
        *[
            "/m/a.txt",
            "/m/a.txt.gz",
            "/m/a-b",
            "/m/a",
            "/m/a/b.txt",
            "/m/B.txt",
            "/m/a%_\\.txt",
        ],
        *["/m/aa", "/m/_draft.txt", "/m/.swap", "/m/_k=v", "/m/_old/c.txt"],
        *["/m/x[1].txt", "/m/x1.txt"],
        *[
            "/m/\N{FULLWIDTH TILDE}",
            "/m/\U0001f600",
            "/m*/d.txt",
            "/m//e.txt",
            "/top",
            "bare.bz2",
        ],
    ]
    bodies = {path: make_body(rng.randrange(1, 8)) for path in paths} | {
        "/n/empty.txt": "",
        "/n/_draft.txt": "/forgotten/in-draft\n",
        "/n/blank.gz": BOM + "\r\n\n",
        "/n/long.txt": make_body(150, *LISTABLE_URIS[-2:]),
        "/bad/absent.txt": make_body(5, MISSING_URIS[-1], "/d/absent"),
        "/bad/locked.txt": make_body(5, "/d/locked"),
        "/bad/two-marks.txt": BOM + BOM + "/d/b\n",
    }
    return [(path, text, _random_timestamp(rng)) for path, text in bodies.items()]


def _make_pack_requests(rng: random.Random) -> list[tuple]:
    valid_inputs = [
        *[
            "/m",
            "/m/",
            "/m//",
            "/m/a",
            "/m/a/",
            "/m/*",
            "/m/*.txt",
            "/m/a*a",
            "/m/a*%_\\*",
        ],
        *["/m/**", "/m/x[1]*", "/m/*a*t*", "/m*/d.txt", "/", "*"],
        *["/n/empty.txt", "/n", "/m/_old"],
    ]
    invalid_inputs = [
        None,
        "",
        "/m/_draft.txt",
        "/m/_*",
        "/nowhere",
        "/m/?",
        "/bad",
        "/bad/locked.txt",
    ]
    rows = []
    for request_id in [MIN_LONG, MAX_LONG, *range(70)]:
        inputs = [
            rng.choice(invalid_inputs if rng.random() < 0.15 else valid_inputs)
            for _ in range(3)
        ]
        submitted_at = START_TIME + timedelta(milliseconds=500 * rng.randrange(-8, 16))
        rows.append(
            (
                request_id,
                submitted_at,
                rng.choice([None, [], *[inputs[:1]] * 12, *[inputs + inputs[:1]] * 6]),
                rng.choice([None, -1, *[0, 7, MAX_INT] * 8]),
                rng.choice([None, MAX_INT, *[-3, 0, 1, 2, 5] * 4]),
                rng.choice(
                    [None, "", *["/p", "/p/", "/p//", "/", "../q", "s3a://b/r"] * 4]
                ),
            )
        )
    return rows


def _make_packed_runs(rng: random.Random) -> list[tuple]:
    valid_names = [
        "IToSeq02022025030000",
        "IToSeq31012025000000",
        "IToSeq29022024235959",
    ]
    invalid_names = [
        *["IToSeq29022025000000", "IToSeq01012025240000", "IToSeq01012025235960"],
        *["IToSeq0101202500", "IToSeq01012025000000\n", "IToSeq01012025000000_old"],
        *["IToSeq01010000000000", "", "a/b"],
    ]
    run_specs = [
        (base, folder, base != "/unfinished/")
        for base in ["/r/", "/s/", "/t/", "/u/", "/v/", "/w", "", "/unfinished/"]
        for folder in valid_names
    ]
    run_specs += [("/r/", folder, True) for folder in invalid_names] + [
        ("/t/", "IToSeq05022025000000", False)
    ]
    run_specs += [("/r/", f"IToSeq0{day}022025120000", True) for day in range(1, 6)]
    run_ids = rng.sample(
        [MIN_LONG, MAX_LONG, *range(-1, len(run_specs) - 3)], len(run_specs)
    )
    return [
        (run_id, base, folder, rng.choice([None, -1, 0, 1, 3, 9, MAX_INT]), finished)
        for run_id, (base, folder, finished) in zip(run_ids, run_specs)
    ]


def _make_run_pointers() -> list[tuple]:
    targets = {
        "/r/": "/r/IToSeq05022025120000",
        "/s/": "/s/IToSeq29022024235959",
        "/t/": "/t/IToSeq05022025000000",
        "/u/": "/u/IToSeq02022025030000\n",
        "/w": "/wIToSeq02022025030000",
        "/unfinished/": None,
        "/elsewhere/": "/v/IToSeq29022024235959",
        "": "",
    }
    return [(base, target, START_TIME) for base, target in targets.items()]


def _make_shard_records(rng: random.Random, runs: list[tuple]) -> list[tuple]:
    file_names = ["n0-r-00000", "n1-r-00001", "n10-r-00010"]
    file_names += ["n01-r-00001", "n100000-r-100000", "../x", ""]
    suffixes = [
        *["_r_0", "_r_1"] * 4,
        "_r_007",
        "_r_15",
        "_r_16",
        "_r_1234567890",
        "_r_-1",
        "_r_",
        "",
    ]
    rows = [
        (runs[0][0], "n2-r-00002", pos, f"/d/{pos // 2}_r_2", b"") for pos in range(20)
    ]
    for run_id, n_records in [
        (999, 5),
        *((run[0], rng.choice([0, 2, 6, 30])) for run in runs),
    ]:
        for file_name in rng.sample(file_names, 2):
            for pos in rng.sample(range(-20, 60), n_records):
                key = _random_uri(rng) + rng.choice(suffixes)
                rows.append((run_id, file_name, pos, key, rng.choice(PAYLOADS[:6])))
    return rows


def _changes(rng: random.Random) -> list[tuple]:
    rows = []
    for change_id in [MIN_LONG, MAX_LONG, *range(-10, 200)]:
        operation = rng.choice(["put", "put", "put", "delete", "PUT", "touch"])
        content = rng.choice([None, *PAYLOADS[:6]])
        row = (
            change_id,
            _random_uri(rng),
            operation,
            content,
            _random_timestamp(rng),
            _random_timestamp(rng),
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def shard_files() -> dict[str, bytes]:
    """Return synthetic shard files keyed by path, most of them deliberately corrupted."""
    header = shards.header()
    marker = shards.SYNC_MARKER
    record = shards.record
    blocks = [
        b"".join(record(f"k{i * j % 7}_r_0", bytes(j * 9)) for j in range(9))
        for i in range(9)
    ]
    multi_block_file = header + marker.join(blocks)
    nested_record = record(
        "outer", bytes(800) + marker + record("inner", b"x") + marker + bytes(800)
    )
    return {
        "/i/a/n0-r-00000": multi_block_file,
        "/i/a/n1-r-00001": header
        + marker
        + marker
        + record("k1_r_0", b"later file")
        + marker,
        "/i/a/_hidden": header
        + record("", b"")
        + record("\U0001f600" * 70 + "_r_1_r_2", b"long"),
        "/i/a/no-records": header,
        "/i/a/b/notes": shards.header(notes={"by": "x" * 900}) + record("k", b"v"),
        "no-folder": header + nested_record + record("after", b"y"),
        "/i/c/cut": multi_block_file[:-5],
        "/i/c/cut-in-marker": header + blocks[0] + marker[:-1],
        "/i/c/zeroed": multi_block_file[:700] + bytes(1500) + multi_block_file[2200:],
        "/i/c/bad-key": header
        + record(b"\xff\xfe", b"v")
        + marker
        + record("good", b"v"),
        "/i/c/huge-length": header + shards.int32(MAX_INT) + blocks[0],
        "/i/c/one-byte-more": multi_block_file + b"\0",
        "/i/d/empty": b"",
        "/i/d/cut-header": header[:-1],
        "/i/d/text-values": shards.header(shards.TEXT_CLASS) + blocks[0] * 4,
        "/i/d/version-5": b"SEQ\x05" + multi_block_file[4:],
        "/i/d/compressed": header.replace(b"\0\0\0\0\0\0", b"\1\0\1z\0\0\0\0")
        + blocks[0],
    }
