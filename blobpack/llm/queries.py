"""Queries that run the operators with production parameters, given a session and a table folder.

The folder contains ``documents``, ``labels``, ``embeddings`` and ``benchmark`` as Parquet. Any
output files are written under ``spark.checkpoint.dir``. Tokenizer files are loaded from the folder
set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.llm.corpus import repartition_if_small
from blobpack.llm.decontamination import Decontaminator
from blobpack.llm.embeddings import EmbeddingDedup
from blobpack.llm.jaccard import JaccardJoin
from blobpack.llm.language import fit_language_model
from blobpack.llm.lines import apply_bitmaps, build_keep_bitmaps
from blobpack.llm.piece_model import PieceModel
from blobpack.llm.pieces import encode_pieces
from blobpack.llm.quality import fit_quality_model
from blobpack.llm.records import write_token_records
from blobpack.llm.sharding import Directory, text_size
from blobpack.llm.substrings import find_repeated_spans, remove_spans
from blobpack.session import work_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.join(folder, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    return storage.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set, which is excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, sf_dir, "documents")
    language = fit_language_model(docs.where(~is_held_out())).identify("text")
    predictions = repartition_if_small(docs).select("doc_id", language.alias("found"))
    return predictions.select("doc_id", is_held_out().alias("held_out"), "found.*")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    score = fit_quality_model(docs, labels.where(~is_held_out())).score("text")
    scored = repartition_if_small(docs).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest([
    array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
  ]) AS shingle
  FROM worded WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS (
  SELECT a.doc_id AS source, b.doc_id AS target
  FROM (shingles JOIN sizes USING (doc_id)) a
  JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.n, b.n
  HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reached AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION
  SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, coalesce(min(n), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return (
        JaccardJoin().components(read_table(spark, sf_dir, "documents")).drop("version")
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings and summarize each remaining text."""
    docs = read_table(spark, sf_dir, "documents")
    return remove_spans(docs, find_repeated_spans(docs)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each document's token ids as a binary record and summarize the written records."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_folder(spark, "tokens")
    records = write_token_records(
        docs, folder, tokenizer_file(WORD_TOKENIZER), end_id=2
    )
    return records.scan().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


LINE_DEDUP_SQL = r"""
WITH split AS (
  SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), frequent AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
  SELECT *, coalesce(keeper, doc_id) = doc_id AS stays FROM keyed LEFT JOIN frequent USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in at least five documents and summarize each remaining text."""
    docs = read_table(spark, sf_dir, "documents")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.9 and keep the first per cluster."""
    result = EmbeddingDedup().run(read_table(spark, sf_dir, "embeddings"))
    return result.rows.withColumn("audited_recall", F.lit(result.recall))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().report(docs, benchmark)


def hash_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as shards of at most 16 MB of text and return the shard assignments."""
    docs = read_table(spark, sf_dir, "documents")
    sharded = Directory.build(docs, 16 << 20).write(docs, work_folder(spark, "shards"))
    prefix = F.substr(F.bin("shard"), F.lit(2))
    return sharded.select(
        "doc_id", "shard", prefix.alias("prefix"), text_size().alias("n_bytes")
    )


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip decoding check."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    encoded = encode_pieces(read_table(spark, sf_dir, "documents"), model)
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))
