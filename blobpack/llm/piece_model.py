"""A SentencePiece vocabulary as lookup tables, with helpers to split text and decode token ids."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from blobpack import storage
from blobpack.llm import arrays

# SentencePiece represents a space as U+2581.
_SPACE_MARK = "▁"
_PROBE_TEXT = " Ａﬁ  x\t"

# A word's lattice is processed in a single row, so longer runs with no safe split point are
# force-split. ``PieceModel.rejoin`` then applies the merges that the split prevented.
MAX_WORD_CHARS = 256

# Paths encode a merge as rank * _RANK_UNIT + end * POSITION_UNIT, and a piece as
# MARK + end * POSITION_UNIT + id.
POSITION_UNIT = 1 << 24
NO_PIECE = POSITION_UNIT - 1
MARK = 1 << 60
_RANK_UNIT = 2 * MAX_WORD_CHARS * POSITION_UNIT
# Unigram scores are summed as fixed-point integers. An unknown character scores _UNKNOWN_PENALTY
# below the lowest-scoring piece.
_SCORE_UNIT = 1 << 32
_UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram model with byte fallback and no text normalisation.

    Attributes:
        surfaces: The decoded bytes of each token, indexed by id.
        scores: The score of each regular piece, keyed by id.
        byte_ids: The fallback token id for each byte value.
        prefix: The string that the model prepends to each text.
    """

    surfaces: Sequence[bytes]
    scores: Mapping[int, float]
    byte_ids: Sequence[int]
    prefix: str = " "

    @classmethod
    def load(cls, model_file: str) -> "PieceModel":
        model = SentencePieceProcessor(model_proto=storage.read_bytes(model_file))
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        prefix, probe, _ = (
            model.normalize(_PROBE_TEXT)
            .replace(_SPACE_MARK, " ")
            .partition(_PROBE_TEXT)
        )
        if not probe or not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} is not lossless: it alters text or lacks byte pieces"
            )
        surfaces, scores = [b""] * len(model), {}
        for piece_id in range(len(model)):
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes([byte_ids.index(piece_id)])
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                surfaces[piece_id] = (
                    model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
                )
                scores[piece_id] = model.get_score(piece_id)
        return cls(surfaces, scores, byte_ids, prefix)

    @cached_property
    def is_bpe(self) -> bool:
        """Whether the scores are integer BPE ranks rather than unigram log-probabilities."""
        return all(score == int(score) for score in self.scores.values())

    @property
    def unknown_cost(self) -> int:
        return round((_UNKNOWN_PENALTY - min(self.scores.values())) * _SCORE_UNIT)

    def piece_table(self) -> pa.Table:
        """Return a table of each ``piece``, its ``id``, and its ``path`` as a standalone word.

        A path starts with its cost: the negated score for a unigram model, or the merges that build
        the piece for BPE. Pieces that BPE merges cannot produce are omitted, as the model never
        emits them.
        """
        is_bpe, rows = self.is_bpe, []
        for piece, piece_id in self._ids.items():
            cost = [round(-self.scores[piece_id] * _SCORE_UNIT)]
            tokens = [piece]
            if is_bpe:
                cost, tokens = _bpe_merge(piece, self._ranks)
            if tokens == [piece]:
                path = [*cost, MARK + len(piece) * POSITION_UNIT + piece_id]
                rows.append({"piece": piece, "id": piece_id, "path": path})
        return pa.Table.from_pylist(rows)

    def cut_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no piece can span; return the words and each text's offsets."""
        prefixed = pc.binary_join_element_wise(self.prefix, texts, "")
        data, offsets = arrays.byte_view(pc.if_else(pc.equal(texts, ""), "", prefixed))
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:] = self._is_safe_cut[arrays.sliding_int_view(data, "<u2")]
        is_word_start[offsets] = True
        splits = np.flatnonzero(is_word_start)
        if len(too_long := np.flatnonzero(np.diff(splits) > MAX_WORD_CHARS)):
            for start, end in zip(splits[too_long], splits[too_long + 1]):
                char_starts = start + np.flatnonzero(data[start:end] & 0xC0 != 0x80)
                is_word_start[char_starts[::MAX_WORD_CHARS]] = True
            splits = np.flatnonzero(is_word_start)
        return arrays.binary_array(data, splits).view(pa.string()), np.searchsorted(
            splits, offsets
        )

    def rejoin(self, chunks: Iterable[list[int]]) -> list[int]:
        """Combine the BPE ids of consecutive chunks into the ids of the full text.

        A sequence matches the BPE encoding if and only if every adjacent pair re-encodes to itself.
        A window around each chunk boundary is therefore re-encoded, and widened until its outermost
        pieces are unchanged.
        """
        ids = []
        reencode = lru_cache(1024)(self._merge_anew)
        for chunk in chunks:
            radius = 1
            while True:
                window = (*ids[-radius:], *chunk[:radius])
                merged = reencode(window)
                is_left_stable = radius >= len(ids) or merged[0] == window[0]
                if is_left_stable and (
                    radius >= len(chunk) or merged[-1] == window[-1]
                ):
                    break
                radius *= 2
            ids[-radius:] = merged + chunk[radius:]
        return ids

    def _merge_anew(self, ids: Sequence[int]) -> list[int]:
        merged = []
        for is_regular, run in groupby(ids, lambda piece_id: piece_id in self.scores):
            if not is_regular:
                merged += run
                continue
            text = b"".join(self.surfaces[piece_id] for piece_id in run).decode()
            for token in _bpe_merge(text, self._ranks)[1]:
                fallback_ids = (self.byte_ids[byte] for byte in token.encode())
                merged += [self._ids[token]] if token in self._ids else fallback_ids
        return merged

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence to bytes. Control ids decode as empty; out-of-range ids raise."""
        token_bytes = arrays.list_array(self._surface_array.take(ids), offsets)
        joined = pc.binary_join(token_bytes, pa.scalar(b""))
        stripped = pc.binary_replace_slice(joined, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(joined, self.prefix), stripped, joined)

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {self.surfaces[piece_id].decode(): piece_id for piece_id in self.scores}

    @cached_property
    def _ranks(self) -> dict[str, int]:
        """The BPE merge rank of each piece. Equal scores share a rank."""
        ranks = np.unique(
            [-score for score in self.scores.values()], return_inverse=True
        )[1]
        return dict(zip(self._ids, ranks.tolist(), strict=True))

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self.surfaces, pa.binary())

    @cached_property
    def _is_safe_cut(self) -> np.ndarray:
        """A mask of byte pairs that occur in no piece and whose second byte starts a character."""
        is_safe = np.arange(1 << 16) >> 14 != 0b10
        data, offsets = arrays.byte_view(self._surface_array.take(list(self.scores)))
        is_safe[np.delete(arrays.sliding_int_view(data, "<u2"), offsets[1:] - 1)] = (
            False
        )
        return is_safe


def _bpe_merge(text: str, ranks: Mapping[str, int]) -> tuple[list[int], list[str]]:
    """Return a short text's BPE merges and tokens, merging lowest rank first, leftmost on ties."""
    splits, merges = list(range(len(text) + 1)), []
    while candidates := [
        (ranks[joined], end, split)
        for (start, split), end in zip(pairwise(splits), splits[2:])
        if (joined := text[start:end]) in ranks
    ]:
        rank, end, split = min(candidates)
        splits.remove(split)
        merges.append(rank * _RANK_UNIT + end * POSITION_UNIT)
    return merges, [text[start:end] for start, end in pairwise(splits)]
