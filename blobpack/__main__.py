"""CLI that packs one run: ``python -m blobpack MANIFEST... APPROX_COUNT NUM_SHARDS BASE``."""

import argparse
import sys
from collections.abc import Sequence

from blobpack import build_session, pack

EXIT_PARTIAL_FAILURE = 3


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="blobpack",
        description="Pack the files listed in manifests into a new run of SequenceFile shards.",
        epilog=f"Prints the run's path. Exits with {EXIT_PARTIAL_FAILURE} if manifests were refused.",
    )
    parser.add_argument(
        "manifests", nargs="+", help="manifest files, folders or patterns"
    )
    parser.add_argument(
        "approx_count", type=int, help="about how many files are listed"
    )
    parser.add_argument("num_shards", type=int, help="how many SequenceFiles to write")
    parser.add_argument("base", help="the folder that holds the runs and their pointer")
    parser.add_argument(
        "--concurrent",
        action="store_true",
        help="share the base with other running jobs",
    )
    parser.add_argument(
        "--no-check",
        dest="check_first",
        action="store_false",
        help="fail on an unreadable entry, instead of first refusing its manifest",
    )
    options = vars(parser.parse_args(argv))

    run = pack(build_session(), **options)
    print(run.path)
    n_rejected = run.report.count()
    if n_rejected:
        print(
            f"refused manifests: {n_rejected}; see {run.path}/_reports/refused",
            file=sys.stderr,
        )
    return EXIT_PARTIAL_FAILURE if n_rejected else 0


if __name__ == "__main__":
    sys.exit(main())
