"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

A sequence of pieces is a valid BPE encoding if and only if each adjacent pair is the encoding of
its own concatenation. The encoder therefore never runs BPE merges on a whole text: it greedily
takes the longest piece compatible with the previous one, and backtracks when there is none.
"""

import os
import re
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from watchfloor.llm.batches import sizes_to_offsets, to_utf8_bytes
from watchfloor.llm.frames import with_computed_columns

SPACE = "▁"
_WORD_PATTERN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NONE = -1
_PAIR_CACHE_SIZE = 2**19
# 0xFF never occurs in UTF-8, so it is a safe sentinel for control pieces, which end a byte sequence.
_CONTROL_BYTE = b"\xff"
_INVALID_BYTE_REPLACEMENTS = {0xDC00 + byte: "�" for byte in range(0x80, 0xFF)} | {
    0xDCFF: None
}


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, without BOS or EOS tokens.

    Null and empty texts produce no tokens. Returns one row per input row, regardless of ids or
    duplicates, without a shuffle. Replaces any existing ``ids`` column. Empty input returns no rows.
    """
    encoder = Encoder(read_model(model_path))
    return with_computed_columns(
        docs, lambda texts: [encoder.encode(texts)], "ids array<int>", "text"
    )


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``.

    A null list decodes to an empty string. Null and out-of-vocabulary ids map to the unknown token.
    """
    decoder = Decoder(read_model(model_path))
    return with_computed_columns(
        df, lambda ids: [decoder.decode(ids)], "decoded string", "ids"
    )


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in one Python worker instead of two."""
    model = read_model(model_path)
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)]

    return with_computed_columns(
        docs, encode_and_decode, "ids array<int>, decoded string", "text"
    )


def default_model_path() -> str:
    """Return the path of the 32,000-piece model in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str) -> ModelProto:
    """Load a model, raising ``ValueError`` if it uses features that would make encoding inexact."""
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    normal_pieces = {
        entry.piece for entry in model.pieces if entry.type == entry.NORMAL
    }
    requirements = {
        "merge-type pieces": trainer_spec.model_type == TrainerSpec.BPE,
        "byte fallback": trainer_spec.byte_fallback,
        "no character normalization": not normalizer_spec.precompiled_charsmap,
        "white space kept as it is": not normalizer_spec.remove_extra_whitespaces,
        "a space added before the text": normalizer_spec.add_dummy_prefix,
        "no piece that spans words": all(
            _WORD_PATTERN.fullmatch(entry.piece) for entry in model.pieces
        ),
        "a piece for each character of a piece": set("".join(normal_pieces))
        <= normal_pieces,
        "no user-defined or unused pieces": all(
            entry.type not in (entry.USER_DEFINED, entry.UNUSED)
            for entry in model.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"{path} is not supported; it must have {', '.join(unmet)}")
    return model


class Encoder:
    """Backtracking BPE encoder, vectorized over the distinct words of a batch.

    Pieces are stored with plain spaces, which frees ``SPACE`` to act as the word separator with
    sentinel id ``_word_end``. Out-of-vocabulary characters get the sentinel id ``_unknown``.
    """

    def __init__(self, model: "ModelProto"):
        ids = {
            entry.piece.replace(SPACE, " "): piece_id
            for piece_id, entry in enumerate(model.pieces)
        }
        self._scores = {
            piece: entry.score
            for piece, entry in zip(ids, model.pieces, strict=True)
            if entry.type == entry.NORMAL
        }
        self._pieces = list(ids)
        self._unknown = len(ids)
        self._word_end = len(ids) + 1
        self._sizes = np.array([*map(len, ids), 1, 1])
        self._byte_ids = np.array([ids[f"<0x{byte:02X}>"] for byte in range(256)])
        self._verdicts: dict[int, bool] = {}

        reachable = {piece for piece in self._scores if self._merge(piece) == [piece]}
        char_ids = {ord(piece): ids[piece] for piece in reachable if len(piece) == 1}
        char_ids[ord(SPACE)] = self._word_end
        self._letter_ids = np.full(max(char_ids) + 2, self._unknown, np.int32)
        self._letter_ids[list(char_ids)] = list(char_ids.values())
        self._next_shorter = np.full(len(self._sizes), _NONE)
        self._matcher = ahocorasick.Automaton()
        for piece in (piece for piece in reachable if len(piece) > 1):
            self._matcher.add_word(piece, ids[piece])
            prefixes = (piece[:size] for size in range(len(piece) - 1, 0, -1))
            self._next_shorter[ids[piece]] = next(
                ids[p] for p in prefixes if p in reachable
            )
        self._matcher.make_automaton()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids. No piece spans words, so each distinct word is encoded once."""
        words, offsets = _split_words(texts)
        distinct = words.dictionary_encode()
        encoded = self._encode_words(to_utf8_bytes(distinct.dictionary)).take(
            distinct.indices
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(offsets), encoded.flatten()
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        joined = SPACE.encode().join([*words, b""])
        selected = self._backtrack(self._longest_matches(joined.decode()))
        # Emit each piece at its first byte; unknown characters fall back to one id per byte.
        data = np.frombuffer(joined, np.uint8)
        is_char_start = (data & 0xC0) != 0x80
        pieces = selected[np.cumsum(is_char_start) - 1]
        is_unknown = pieces == self._unknown
        emit_mask = is_unknown | (is_char_start & (pieces != _NONE))
        ids = np.where(is_unknown, self._byte_ids[data], pieces)[emit_mask].astype(
            np.int32
        )
        word_ends = np.flatnonzero(ids == self._word_end)
        sizes = np.diff(word_ends, prepend=-1) - 1
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), np.delete(ids, word_ends)
        )

    def _longest_matches(self, text: str) -> np.ndarray:
        """Find the longest piece starting at each character in a single Aho-Corasick scan."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        longest = self._letter_ids.take(code_points, mode="clip").astype(np.int64)
        matches = np.fromiter(chain.from_iterable(self._matcher.iter(text)), np.int64)
        end_indices, pieces = matches[::2], matches[1::2]
        sizes = self._sizes[pieces]
        np.maximum.at(longest, end_indices + 1 - sizes, sizes << 32 | pieces)
        return longest & (2**32 - 1)

    def _backtrack(self, longest: np.ndarray) -> np.ndarray:
        """Return the id of the selected piece starting at each character, or ``_NONE``.

        The text is split into segments that no match crosses. In each iteration, every segment
        accepts its candidate, tries the next shorter one, or backtracks by one piece.
        """
        next_pos = np.arange(len(longest)) + 1
        stop = next_pos[
            np.maximum.accumulate(next_pos - 1 + self._sizes[longest]) == next_pos
        ]
        pos = np.append(0, stop)[:-1]
        piece = longest[pos]
        selected, previous = np.full((2, len(longest)), _NONE)
        # Each prefix has a unique encoding, so a failed position never needs to be retried.
        failed = np.zeros(len(longest) // 8 + 1, np.uint8)
        while len(pos):
            end = pos + self._sizes[piece]
            valid = (failed[end >> 3] >> (end & 7) & 1 == 0) & self._compatible(
                previous[pos], piece
            )
            selected[pos[valid]] = piece[valid]
            active = ~valid | (end < stop)
            pos, end, stop, piece, valid = (
                array[active] for array in (pos, end, stop, piece, valid)
            )

            previous[end[valid]] = piece[valid]
            pos = np.where(valid, end, pos)
            piece = np.where(valid, longest[pos], self._next_shorter[piece])

            exhausted = np.flatnonzero(piece == _NONE)
            np.bitwise_or.at(
                failed,
                pos[exhausted] >> 3,
                (1 << (pos[exhausted] & 7)).astype(np.uint8),
            )
            piece[exhausted] = previous[pos[exhausted]]
            pos[exhausted] -= self._sizes[piece[exhausted]]
            selected[pos[exhausted]] = _NONE
        return selected

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair's concatenated text encodes back to the same two pieces."""
        if len(self._verdicts) > _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        distinct = pa.array(left << 32 | right).dictionary_encode()
        pairs = distinct.dictionary.to_numpy().tolist()
        for pair in set(pairs).difference(self._verdicts):
            texts = (
                [self._pieces[piece_id] for piece_id in divmod(pair, 2**32)]
                if pair >= 0
                else []
            )
            self._verdicts[pair] = self._merge("".join(texts)) == texts
        return np.fromiter(map(self._verdicts.get, pairs), bool)[
            distinct.indices.to_numpy()
        ]

    def _merge(self, text: str) -> list[str]:
        """Apply standard BPE merges to a short text, highest score first and leftmost on ties."""
        symbols = list(text)
        while candidates := [
            (-self._scores[left + right], index)
            for index, (left, right) in enumerate(pairwise(symbols))
            if left + right in self._scores
        ]:
            _, index = min(candidates)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, and the offset of each text's first word.

    A space (the SentencePiece dummy prefix) is prepended to each non-empty text.
    """
    prefixed = [
        text and b" " + text.replace(SPACE.encode(), b" ")
        for text in to_utf8_bytes(texts)
    ]
    data = b"".join(prefixed)
    text_starts = sizes_to_offsets(np.array([len(text) for text in prefixed]))
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[text_starts] = True
    starts = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, *map(pa.py_buffer, (starts, data))
    )
    return words, starts.searchsorted(text_starts)


class Decoder:
    """Decoder that maps a model's token ids back to text."""

    def __init__(self, model: "ModelProto"):
        def get_surface_bytes(entry) -> bytes:
            if entry.type == entry.BYTE:
                return bytes.fromhex(entry.piece[3:5]).replace(
                    _CONTROL_BYTE, "�".encode()
                )
            if entry.type == entry.UNKNOWN:
                return model.trainer_spec.unk_surface.encode()
            if entry.type == entry.CONTROL:
                return _CONTROL_BYTE
            return entry.piece.replace(SPACE, " ").encode()

        self._surfaces = pa.array(map(get_surface_bytes, model.pieces), pa.binary())
        self._is_control = [entry.type == entry.CONTROL for entry in model.pieces]
        self._opens_word = [entry.piece.startswith(SPACE) for entry in model.pieces]
        self._unknown = model.trainer_spec.unk_id

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids, replacing every invalid UTF-8 byte with U+FFFD."""
        return [self._text(ids.values) if ids.is_valid else "" for ids in id_lists]

    def _text(self, raw_ids: pa.Array) -> str:
        ids = (raw_ids.fill_null(-1) if raw_ids.null_count else raw_ids).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        surfaces = pa.ListArray.from_arrays([0, len(ids)], self._surfaces.take(ids))
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.binary()))[0].as_py()
        word_start_flags = (
            self._opens_word[piece] for piece in ids if not self._is_control[piece]
        )
        joined = (
            joined.replace(b" ", b"", 1) if next(word_start_flags, False) else joined
        )
        try:
            return joined.decode()
        except UnicodeDecodeError:
            return joined.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )
