"""Synthetic tables of fuzzed rows. Names use a small set of fragments, so collisions are common."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import awkward, shards

_URI_FRAGMENTS = [
    *"aab1//._ \t%+:~*\\\0\n",
    "..",
    "_r_",
    "s3://",
    "\U0001f600",
    awkward.BOM,
]
_NAME_FRAGMENTS = [*"aaabb_.%\\", ".gz"]
_FOLDERS = ["", "/", "/m/", "/m/", "/m/a/", "/m//", "*/"]
_BASE_PATHS = ["", "/", "/b", "/b/", "/b//", "s3://b/"]


class _FuzzRandom(random.Random):
    def text(self, fragments: list[str], max_fragments: int) -> str:
        return "".join(self.choices(fragments, k=self.randint(0, max_fragments)))

    def texts(self, fragments: list[str], max_fragments: int, count: int) -> list[str]:
        return sorted({self.text(fragments, max_fragments) for _ in range(count)})

    def time(self) -> datetime:
        return awkward.START_TIME + timedelta(hours=self.randrange(-30, 120))

    def or_null(self, value: object) -> object:
        return None if self.random() < 0.08 else value

    def damaged(self, data: bytes) -> bytes:
        """Return the data unchanged, truncated, or with a few bytes overwritten."""
        offset = self.randint(0, len(data))
        noise = self.randbytes(self.randint(1, 3))
        return self.choice(
            [
                data,
                data,
                data[:offset],
                data[:offset] + noise + data[offset + len(noise) :],
            ]
        )


def write_fuzzed_tables(output_dir: Path, seed: int) -> None:
    rng = _FuzzRandom(seed)
    uris = rng.texts(_URI_FRAGMENTS, 5, 110)
    small_payloads = awkward.PAYLOADS[:6]
    payloads = [*awkward.PAYLOADS, *awkward.LARGE_PAYLOADS.values()]
    blobs = {uri: rng.or_null(rng.damaged(rng.choice(payloads))) for uri in uris}
    blobs = dict(rng.sample(list(blobs.items()), len(blobs) - 10)) | {"unlisted": b""}

    def random_uri() -> str:
        return rng.choice(rng.choice([uris[len(uris) // 2 :][:2], uris, uris]))

    def random_key() -> str:
        return random_uri() + rng.choice(
            ["", *(f"_r_{n}" for n in (0, 0, 1, 2, "02", 16))]
        )

    def random_path(*extra_fragments: str) -> str:
        return rng.choice(_FOLDERS) + rng.text([*_NAME_FRAGMENTS, *extra_fragments], 3)

    def random_shard_file() -> bytes:
        parts = [
            shards.SYNC_MARKER,
            *(
                shards.record(random_key(), rng.choice(small_payloads))
                for _ in range(4)
            ),
        ]
        return rng.damaged(
            shards.header() + b"".join(rng.choices(parts, k=rng.randrange(30)))
        )

    manifests = {
        random_path(): "".join(
            random_uri() + rng.text(["\n", "\r"], 2) + "\n"
            for _ in range(rng.randrange(5))
        )
        for _ in range(90)
    }
    run_names = ["IToSeq" + rng.time().strftime("%d%m%Y%H%M%S") for _ in range(6)] + [
        "old"
    ]
    run_locations = rng.sample(
        [(base, name) for base in _BASE_PATHS for name in sorted(set(run_names))], 20
    )
    changes = [
        (
            n,
            random_uri(),
            rng.choice(["put", "put", "delete"]),
            rng.or_null(rng.choice(small_payloads)),
        )
        + (rng.time(), rng.time())
        for n in range(-20, 180)
    ]
    awkward.write_tables(
        output_dir,
        rng,
        blobs=[
            (*blob, rng.or_null(rng.choice("xy")), rng.time()) for blob in blobs.items()
        ],
        manifest_lines=[
            (
                rng.choice([0, 0, n % 9]),
                n,
                rng.or_null(random_uri()),
                rng.or_null(rng.time()),
            )
            + (rng.time(),)
            for n in range(400)
        ],
        manifest_files=[(*manifest, rng.time()) for manifest in manifests.items()],
        pack_requests=[
            (
                n,
                rng.time(),
                [random_path(*"******") for _ in range(rng.choice([1, 1, 3]))],
            )
            + (
                rng.randrange(-1, 30),
                rng.or_null(rng.randrange(-1, 5)),
                rng.choice(_BASE_PATHS),
            )
            for n in range(120)
        ],
        packed_runs=[
            (n, *location, rng.or_null(rng.randrange(5)), rng.random() < 0.8)
            for n, location in enumerate(run_locations)
        ],
        run_pointers=[
            (base, base + name, rng.time())
            for base, name in dict(run_locations[:7]).items()
        ],
        shard_records=[
            (
                rng.randrange(22),
                f"n{n % 3}-r-0000{n % 2}",
                n,
                random_key(),
                rng.choice(small_payloads),
            )
            for n in range(500)
        ],
        shard_files=list(
            {random_path(): random_shard_file() for _ in range(60)}.items()
        ),
        blob_changes=changes + rng.sample(changes, 40),
        documents=[
            (n, rng.or_null(random_uri()), rng.or_null(random_path()))
            for n in range(30)
        ],
        pages=[(n, rng.or_null(random_uri())) for n in range(9)],
    )
