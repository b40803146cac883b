"""SentencePiece encoding and decoding of whole documents.

Pieces never cross word boundaries, so only distinct words need lattice segmentation. The texts are
never shuffled. They are scanned once to extract the words in each block of input partitions, and
again to be encoded with that block's lexicon, which is stored in the shared folder.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobpack import storage
from blobpack.llm import arrays, corpus
from blobpack.llm.lattice import segment_words
from blobpack.llm.piece_model import MAX_WORD_CHARS, PieceModel
from blobpack.session import work_folder

# Words are segmented once per region. Their block membership is stored as a 64-bit mask.
_BLOCKS_PER_REGION = 64
_SPLIT_CHUNK_BYTES = 5 << 20
_WORDS_PER_FLUSH = 1 << 21
_BYTES_PER_LATTICE_TASK = 8 << 20
_LEXICON_CACHE_BYTES = 128 << 20


def encode_pieces(
    docs: DataFrame, model: PieceModel, block_bytes: int = 128 << 20
) -> DataFrame:
    """Encode each row as ``doc_id``, ``ids`` and ``round_trip`` (whether the ids decode to the text).

    Null or empty text produces no ids. The ids match the SentencePiece library, with two
    exceptions. A literal U+2581 is encoded as bytes, whereas the library converts it to a space.
    Unigram models segment long runs with no guaranteed piece boundary in 256-character chunks;
    BPE ids are exact for runs of any length.
    """
    spark = docs.sparkSession
    texts = corpus.keyed_texts(docs).drop("version")
    n_bytes = corpus.total_text_bytes(texts)
    folder = work_folder(spark, "lexicons")
    n_blocks = max(math.ceil(n_bytes / block_bytes), 1)
    list_words = partial(_list_words, model, n_blocks)
    words = (
        corpus.map_batches(
            texts.select("text"), list_words, "word string, region int, blocks long"
        )
        .repartition(
            corpus.estimate_num_tasks(spark, n_bytes, _BYTES_PER_LATTICE_TASK),
            "word",
            "region",
        )
        .groupBy("word", "region")
        .agg(F.bit_or("blocks").alias("blocks"))
    )
    bits = F.sequence(F.lit(0), F.lit(min(n_blocks, _BLOCKS_PER_REGION) - 1))
    block = F.col("region") * _BLOCKS_PER_REGION + F.col("bit")
    with corpus.scratch_tables(spark) as materialize:
        entries = (
            segment_words(
                words, materialize(spark.createDataFrame(model.piece_table())), model
            )
            .withColumn(
                "bit",
                F.explode(F.filter(bits, lambda bit: F.getbit("blocks", bit) == 1)),
            )
            .select("word", "ids", block.alias("block"))
            .repartitionById(n_blocks, "block")
        )
        entries.write.partitionBy("block").parquet(storage.to_spark_path(folder))
    encode_texts = partial(_encode_texts, model, folder, n_blocks)
    return corpus.map_batches(
        texts, encode_texts, "doc_id long, ids array<int>, round_trip boolean"
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text.

    A null array returns null, and null ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    corpus.prepare_workers(SparkSession.active())

    def decode(sequences: pa.Array) -> pa.Array:
        return model.decode(*arrays.list_view(sequences))

    text = F.make_valid_utf8(
        F.arrow_udf(decode, "binary")(F.array_compact(ids)).cast("string")
    )
    return F.when(F.isnotnull(ids), text)


def _current_block(n_blocks: int) -> int:
    return TaskContext.get().partitionId() % n_blocks


def _list_words(
    model: PieceModel, n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    region, bit = divmod(_current_block(n_blocks), _BLOCKS_PER_REGION)

    def flush(chunks: list[pa.Array]) -> list:
        words = pa.chunked_array(chunks, pa.string()).unique()
        return [
            words,
            np.full(len(words), region),
            np.full(len(words), np.int64(1) << bit),
        ]

    buffer = []
    for batch in corpus.chunk_batches(batches, _SPLIT_CHUNK_BYTES):
        buffer.append(model.cut_words(batch["text"])[0].unique())
        if sum(map(len, buffer)) >= _WORDS_PER_FLUSH:
            yield flush(buffer)
            buffer = []
    yield flush(buffer)


def _encode_texts(
    model: PieceModel, folder: str, n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    lexicon = None
    for batch in corpus.chunk_batches(batches, _SPLIT_CHUNK_BYTES):
        lexicon = lexicon or _Lexicon(folder, _current_block(n_blocks), n_blocks)
        words, word_offsets = model.cut_words(batch["text"])
        words = words.dictionary_encode()
        ids, offsets = arrays.list_view(
            lexicon.spell(words.dictionary).take(words.indices)
        )
        is_max_length = pc.equal(pc.utf8_length(words.dictionary), MAX_WORD_CHARS)
        splits = offsets[1:][
            is_max_length.take(words.indices).to_numpy(zero_copy_only=False)
        ]
        offsets = offsets[word_offsets]
        if model.is_bpe and len(splits):
            ids, offsets = _repair_split_boundaries(model, ids, offsets, splits)
        round_trip = pc.equal(
            model.decode(ids, offsets), batch["text"].cast(pa.binary())
        )
        yield [batch["doc_id"], arrays.list_array(ids, offsets), round_trip]


def _repair_split_boundaries(
    model: PieceModel, ids: np.ndarray, offsets: np.ndarray, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Recompute token ids and text offsets as if long runs had not been split at ``splits``."""
    sequences = [ids[a:b] for a, b in pairwise(offsets)]
    splits = np.setdiff1d(splits, offsets)
    row_indices = np.searchsorted(offsets, splits) - 1
    for start, end in pairwise(arrays.run_offsets(row_indices)):
        row = row_indices[start]
        parts = np.split(sequences[row], splits[start:end] - offsets[row])
        sequences[row] = np.array(
            model.rejoin(part.tolist() for part in parts), ids.dtype
        )
    return np.concatenate(sequences), arrays.lengths_to_offsets(
        list(map(len, sequences))
    )


class _Lexicon:
    """Word-to-token-id lookup for one block, with a bounded in-memory cache.

    If the input is partitioned differently on the second scan, a task may see words from other
    blocks. It then falls back to scanning their lexicons, so partitioning only affects performance.
    """

    def __init__(self, folder: str, block: int, n_blocks: int) -> None:
        self._folders = [
            storage.join(folder, f"block={(block + step) % n_blocks}")
            for step in range(n_blocks)
        ]
        self._held, n_bytes = [], 0
        for entries in self._read(self._folders[:1]):
            if (n_bytes := n_bytes + entries.nbytes) > _LEXICON_CACHE_BYTES:
                break
            self._held.append(entries)

    def spell(self, words: pa.Array) -> pa.Array:
        """Look up the token ids for each word. The words must be distinct."""
        indices = np.full(len(words), -1)
        id_chunks = [pa.array([], pa.list_(pa.int32()))]
        batches = chain(self._held, self._read(self._folders))
        while len(missing := np.flatnonzero(indices < 0)):
            if (entries := next(batches, None)) is None:
                raise LookupError("the documents changed while they were being encoded")
            matches = pc.index_in(entries["word"], words.take(missing))
            resolved = missing[matches.drop_null().to_numpy()]
            indices[resolved] = sum(map(len, id_chunks)) + np.arange(len(resolved))
            id_chunks.append(
                entries["ids"].filter(matches.is_valid()).cast(id_chunks[0].type)
            )
        return pa.concat_arrays(id_chunks).take(indices)

    @staticmethod
    def _read(folders: list[str]) -> Iterator[pa.RecordBatch]:
        for folder in folders:
            for path, _ in storage.stream_folder(folder):
                if path.endswith(".parquet"):
                    with storage.open_file(path) as file:
                        yield from pq.ParquetFile(file).iter_batches(
                            1 << 20, use_threads=False
                        )
