"""Test lattice tokenization against the SentencePiece library and exhaustive segmentation."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from blobpack.llm import pieces
from blobpack.llm.piece_model import PieceModel
from blobpack.llm.pieces import decode_pieces, encode_pieces
from blobpack.llm.queries import PIECE_MODEL, tokenizer_file
from tests.llm.support import make_edge_case_rows, generate_text, table
from tests.support.compare import assert_rows_equal


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_file(PIECE_MODEL))


def test_token_ids_match_sentencepiece(spark, spread_out, model):
    rng = random.Random(19)
    processor = SentencePieceProcessor(tokenizer_file(PIECE_MODEL))
    surfaces = [model.surfaces[piece_id].decode() for piece_id in model.scores]
    texts = ["".join(rng.choices(surfaces, k=40)) for _ in range(100)]
    texts += [
        f"x{pattern * n}y"
        for pattern in (" ", "a", "=", "-", "ab", "\n")
        for n in range(40)
    ]
    texts += [
        generate_text(rng, 20_000),
        "<s> <0x41> </s>",
        " lead",
        "trail ",
        "𝔘 \U0010ffff ﬁ é",
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(1000),
        (None, "no id"),
        (0, texts[0]),
    ]
    expected = [
        (doc_id, tuple(processor.encode(text or "")), True) for doc_id, text in rows
    ]
    assert_rows_equal(
        encode_pieces(table(spark, rows), model, block_bytes=70_000), expected
    )


def test_runs_exceeding_lattice_size_match_sentencepiece(spark, model):
    rng = random.Random(22)
    processor = SentencePieceProcessor(tokenizer_file(PIECE_MODEL))
    lengths = [254, 255, 256, 257, 511, 512, 513, 1500]
    alphabets = ["etaoin", "латон", "ACGT", "ab", "-=", "e\U0010ffffta"]
    texts = [
        "".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in lengths
    ]
    for prefix, pattern, n in product(
        ["", "x", "the "], [" ", "a", "=", "ab", "ing"], lengths
    ):
        texts.append(prefix + pattern * n)
    texts += [" and ".join(texts[:40]), "b" + "a" * 100_000]
    expected = [
        (doc_id, tuple(processor.encode(text)), True)
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        encode_pieces(table(spark, list(enumerate(texts))), model), expected
    )


def test_encode_decode_round_trip(spark, model):
    long_word = "".join(random.Random(20).choices("etaoinлат", k=3000))
    rows = [(1, long_word), (2, "a▁b ▁"), (3, " " * 1000), *make_edge_case_rows(10)]
    encoded_df = encode_pieces(table(spark, rows), model)
    decoded_df = encoded_df.select("doc_id", decode_pieces("ids", model), "round_trip")
    assert_rows_equal(decoded_df, [(doc_id, text or "", True) for doc_id, text in rows])


def test_decodes_edge_case_ids(spark, model):
    rows = [(None,), ([],), ([1, 264, None, 2],), ([model.byte_ids[0xFF]],)]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        decode_pieces("ids", model)
    )
    assert_rows_equal(decoded_df, [(None,), ("",), ("a",), ("�",)])


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(21)
    vocab = ["a", "b", "ab", "ba", "aa", "aba", "bbb"]
    scores = {piece_id: -rng.uniform(1, 5) for piece_id in range(len(vocab))}
    surfaces = [*map(str.encode, vocab), *(bytes([byte]) for byte in range(256))]
    unigram = PieceModel(surfaces, scores, range(len(vocab), len(surfaces)), prefix="")

    def compute_best_score(text):
        matching_ids = (i for i, piece in enumerate(vocab) if text.startswith(piece))
        return max(
            (
                scores[i] + compute_best_score(text[len(vocab[i]) :])
                for i in matching_ids
            ),
            default=0,
        )

    texts = list(map("".join, product("ab", repeat=7)))
    for row in encode_pieces(table(spark, list(enumerate(texts))), unigram).collect():
        assert row.round_trip
        assert sum(map(scores.get, row.ids)) == pytest.approx(
            compute_best_score(texts[row.doc_id])
        )


def test_lexicon_looks_up_words_in_other_blocks(tmp_path):
    for block, word in enumerate(["own", "other"]):
        (tmp_path / f"block={block}").mkdir()
        entries = pa.table({"word": [word], "ids": [[block]]})
        pq.write_table(entries, tmp_path / f"block={block}" / "part.parquet")
    lexicon = pieces._Lexicon(str(tmp_path), 0, 3)
    assert lexicon.spell(pa.array(["other", "own"])).to_pylist() == [[1], [0]]
    with pytest.raises(LookupError):
        lexicon.spell(pa.array(["unseen"]))
