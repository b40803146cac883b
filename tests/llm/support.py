"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "version key row hash keep spans slot label count score share found bucket".split()
)

SYLLABLES = "ka lo mi ren tu sha vo ne"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t \r\n\x0b\x0c",
    "12 34 !?",
    "é",
    "\x00",
    "😀 梦 ß İ",
    "one",
]


def table(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose name collisions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    docs = spark.createDataFrame(pa.table(columns)).repartition(4)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_rows(first_id: int) -> list[Row]:
    return list(enumerate(EDGE_CASE_TEXTS, first_id))


def words(rng: random.Random, n_words: int, syllables: str = SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def remove_duplicate_spans(
    rows: Sequence[Row], width: int
) -> dict[int, tuple[bytes, int]]:
    """Remove repeated byte windows and return (remaining bytes, removed span count) by doc ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: row[0]):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                removal_mask[start : start + width] = b"x" * width
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = kept_bytes, len(re.findall(b"x+", removal_mask))
    return results


def remove_shared_lines(rows: Sequence[Row]) -> list[tuple]:
    """Return (doc ID, line count, dropped line count, deduplicated text) for each row."""
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)

    def get_doc_ids(line: str) -> set[int]:
        key = line.encode().strip().lower().decode()
        return doc_ids_by_line[key] if len(key) >= 40 else set()

    for doc_id, lines in doc_lines:
        for line in lines if doc_id is not None else []:
            get_doc_ids(line).add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        return (
            doc_id is None
            or len(get_doc_ids(line)) < 5
            or max(get_doc_ids(line)) == doc_id
        )

    kept_per_doc = [
        [line for line in lines if should_keep(doc_id, line)]
        for doc_id, lines in doc_lines
    ]
    return [
        (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        for (doc_id, lines), kept_lines in zip(doc_lines, kept_per_doc)
    ]
