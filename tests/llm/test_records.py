"""Test token records against the reference tokenizer and through write/read round trips."""

import io
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blobpack.llm import token_ids
from blobpack.llm.queries import WORD_TOKENIZER, tokenizer_file
from blobpack.llm.records import (
    CorruptRecordError,
    encode_frame,
    read_frame,
    write_token_records,
)
from tests.llm.support import make_edge_case_rows, generate_text, table
from tests.support.compare import assert_rows_equal

EDGE_CASE_STRINGS = [
    "it's",
    "'S",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "é",
    "́",
    "ΑΣ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return token_ids.TokenEncoder(tokenizer.to_str())


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=5)).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    "name, end_id", [(WORD_TOKENIZER, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_record_files_contain_all_rows_in_order(
    spark, spread_out, tmp_path, name, end_id
):
    rng = random.Random(12)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rows = [
        (None, "no id"),
        (-4, generate_text(rng, 30_000)),
        (-1, "twice"),
        (-1, "twice"),
    ]
    rows += [*((i, generate_text(rng, i)) for i in range(40)), *make_edge_case_rows(50)]
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    sequences = [encoding.ids + [end_id] for encoding in encodings]
    expected = [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(
            rows, accumulate(map(len, sequences), initial=0), sequences
        )
    ]
    output_dir = str(tmp_path / "tokens")
    records = write_token_records(
        table(spark, rows), output_dir, tokenizer_file(name), end_id, 30_000
    )
    assert len(list(tmp_path.glob("tokens/*.records"))) > 4
    assert_rows_equal(records.scan(), expected)
    assert_rows_equal(records.shuffled(seed=1), expected)
    order, same_seed_order, other_seed_order = (
        [row.start for row in records.shuffled(seed).collect()] for seed in (1, 1, 2)
    )
    assert order == same_seed_order != other_seed_order and order != sorted(order)


def test_writes_empty_table_and_rejects_existing_output_dir(spark, tmp_path):
    args = table(spark, []), str(tmp_path / "tokens"), tokenizer_file(WORD_TOKENIZER), 2
    assert write_token_records(*args).scan().isEmpty()
    with pytest.raises(FileExistsError):
        write_token_records(*args)


def test_read_frame_detects_bit_flips_and_truncation():
    record = encode_frame(b"payload")
    assert (
        read_frame(io.BytesIO(record)) == b"payload"
        and read_frame(io.BytesIO()) is None
    )
    for offset in range(len(record)):
        # Deliberately corrupt the record by flipping one bit or truncating it.
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[: max(offset, 1)]):
            with pytest.raises(CorruptRecordError):
                read_frame(io.BytesIO(corrupted))


def test_missing_records_raise_error_with_file_name(spark, tmp_path):
    docs = table(spark, [(1, "text")])
    output_dir = str(tmp_path / "tokens")
    records = write_token_records(docs, output_dir, tokenizer_file(WORD_TOKENIZER), 2)
    (file,) = tmp_path.glob("tokens/*.records")
    file.write_bytes(b"")
    with pytest.raises(Exception, match=file.name):
        records.scan().collect()
