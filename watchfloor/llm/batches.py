"""Array helpers for executor-side code that processes one Arrow batch at a time."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 2**20
NOT_LETTERS = r"[^\p{L}\p{M}]+"
NOT_LETTERS_OR_DIGITS = r"[^\p{L}\p{M}\p{N}]+"


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` of text to limit a task's temporary memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return iter_equal_runs((np.cumsum(sizes) - sizes) // SLICE_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller ones by applying :func:`iter_text_slices` to column ``by``."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[by]):
            yield batch[row_slice]


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(values)]):
        if stop > start:
            yield slice(start, stop)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty.

    Note that ``bytes`` methods only recognize ASCII case and whitespace.
    """
    return (
        texts.fill_null("")
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle of ``size`` consecutive words."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        hashes ^= word_hashes[offset : offset + count]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str | None = None) -> "Words":
        """Tokenize on ASCII whitespace, optionally case-folding and splitting on a regex.

        Case folding and regex splitting apply only when ``separators`` is given, and run once per
        distinct whitespace-delimited chunk. Null texts produce no words.
        """
        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = chunks.flatten().dictionary_encode()
        tokens = encoded.dictionary
        chunk_ids = np.arange(len(encoded.dictionary))
        if separators:
            casefolded = pc.replace_substring(pc.utf8_lower(tokens), "ß", "ss")
            splits = pc.split_pattern_regex(casefolded, separators)
            tokens = splits.flatten()
            chunk_ids = pc.list_parent_indices(splits).to_numpy()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        words = tokens.filter(non_empty).dictionary_encode()
        sizes = np.bincount(chunk_ids[non_empty], minlength=len(encoded.dictionary))
        codes = pa.ListArray.from_arrays(sizes_to_offsets(sizes), words.indices).take(
            encoded.indices
        )
        offsets = codes.offsets.to_numpy()[chunks.offsets.to_numpy()]
        return cls(
            words.dictionary, codes.flatten().to_numpy(), offsets.astype(np.int64)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, to_utf8_bytes(self.vocabulary))
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]
