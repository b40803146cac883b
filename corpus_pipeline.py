"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output and the input table directory. All stages
but the last preserve their input columns. Empty tables, nulls and duplicate rows are handled as
documented by each stage's operator in ``blobpack.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.llm.decontamination import Decontaminator
from blobpack.llm.jaccard import JaccardJoin
from blobpack.llm.language import fit_language_model, filter_by_language_score
from blobpack.llm.lines import drop_lines, build_keep_bitmaps
from blobpack.llm.piece_model import PieceModel
from blobpack.llm.pieces import encode_pieces
from blobpack.llm.queries import PIECE_MODEL, is_held_out, read_table, tokenizer_file
from blobpack.session import work_folder
from blobpack.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    return filter_by_language_score(
        docs, fit_language_model(docs.where(~is_held_out()))
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines found in five or more documents. Keep all rows and update ``n_chars``."""
    cleaned_docs = drop_lines(docs, build_keep_bitmaps(docs))
    if "n_chars" not in docs.columns:
        return cleaned_docs
    return cleaned_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, and all empty texts."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return Decontaminator().decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids``, ``round_trip`` and ``n_tokens``."""
    encoded = encode_pieces(docs, PieceModel.load(tokenizer_file(PIECE_MODEL)))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("jaccard_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result beneath ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = work_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), storage.join(work_dir, name))
    return docs
