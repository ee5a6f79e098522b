"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
word is scored by the mean over its n-grams, using the highest order that has a known n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from watchfloor.llm.batches import (
    NOT_LETTERS,
    Words,
    sizes_to_offsets,
    expand_ranges,
    split_batches,
    to_utf8_bytes,
)
from watchfloor.llm.frames import with_computed_columns
from watchfloor.operators.lookup import LookupTable
from watchfloor.storage.scratch import materialize_to_parquet

UNDETERMINED = "und"
_WHOLE_WORD = 0
_LETTER = r"\p{L}"
# Must match the seed of Spark's xxhash64, which produces the feature lookup keys.
_SEED = 42


@dataclass(frozen=True)
class _FeatureFrequencies:
    """(feature, language, gain) entries sorted by hash. Gain is log frequency above the cutoff."""

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, features: pa.Array, word_indices: np.ndarray, shape: tuple
    ) -> tuple:
        """Return each word's mean gain per language and whether it has any known features."""
        encoded = features.dictionary_encode()
        hashes = (
            xxhash.xxh64_intdigest(feature, _SEED)
            for feature in to_utf8_bytes(encoded.dictionary)
        )
        keys = np.fromiter(hashes, np.uint64).view(np.int64)
        bounds = (self.features.searchsorted(keys, side) for side in ("left", "right"))
        feature_indices, entries = expand_ranges(
            *(bound[encoded.indices.to_numpy()] for bound in bounds)
        )
        flat_indices = (
            word_indices[feature_indices] * shape[1] + self.languages[entries]
        )
        sums = np.bincount(
            flat_indices, self.gains[entries], shape[0] * shape[1]
        ).reshape(shape)
        feature_counts = np.bincount(word_indices, minlength=shape[0])
        is_known = np.bincount(word_indices[feature_indices], minlength=shape[0]) > 0
        return sums / np.maximum(feature_counts, 1)[:, None], is_known


@dataclass(frozen=True)
class LanguageModel:
    """Per-language frequencies of whole words (order 0) and character n-grams of each order."""

    languages: list[str]
    orders: list[_FeatureFrequencies]

    @classmethod
    def fit(
        cls, docs: DataFrame, max_order: int = 4, min_frequency: float = 1e-5
    ) -> "LanguageModel":
        """Fit a model on every word in ``docs`` (``text``, ``lang``), skipping null languages.

        Args:
            min_frequency: Relative frequency below which a feature is unseen in a language. Caps the
                model at 1 / ``min_frequency`` entries per language and order, for any corpus size.
        """
        labelled_df = docs.filter("lang IS NOT NULL").select("lang", "text")
        word_counts = (
            labelled_df.mapInArrow(_count_words, "lang string, word string, count long")
            .groupBy("lang", "word")
            .agg(F.sum("count").alias("count"))
        )
        count_features = partial(_count_features, max_order=max_order)
        feature_counts = materialize_to_parquet(
            word_counts.mapInArrow(
                count_features, "lang string, feature string, count long, n long"
            )
            .filter("feature != ' '")
            .groupBy("lang", "n", xxhash64("feature").alias("feature"))
            .agg(F.sum("count").alias("count"))
        )
        totals = LookupTable.of(
            feature_counts.groupBy("lang", "n").agg(F.sum("count").alias("total"))
        )
        entries = (
            totals.join(feature_counts, ["lang", "n"])
            .selectExpr(
                "lang", "n", "feature", f"ln(count / total / {min_frequency}D) AS gain"
            )
            .filter("gain > 0")
            .toArrow()
            .sort_by([("feature", "ascending"), ("lang", "ascending")])
        )
        languages = entries["lang"].unique().sort()
        entries = entries.append_column(
            "language", pc.index_in(entries["lang"], languages)
        )
        tables_by_order = (
            entries.filter(pc.field("n") == order) for order in range(max_order + 1)
        )
        orders = [
            _FeatureFrequencies(
                *(table[name].to_numpy() for name in ("feature", "language", "gain"))
            )
            for table in tables_by_order
        ]
        return cls(languages.to_pylist(), orders)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` to ``docs``, based only on each row's full text.

        The score is the predicted language's softmax probability times the fraction of words with
        known features, so an unseen script scores 0. Ties are broken alphabetically. Null texts and
        texts without letters get ``und`` with score 0, as do all texts if the model is empty. Each
        input row produces one output row, regardless of id or duplicates. Existing ``lang_pred``
        and ``score`` columns are replaced. Empty input produces empty output.
        """
        return with_computed_columns(
            docs, self._predictions, "lang_pred string, score double", "text"
        )

    def _predictions(self, texts: pa.Array) -> list:
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        words = Words.of(texts, NOT_LETTERS)
        gains, is_known = self._word_gains(words.vocabulary)
        text_indices = words.text_numbers()
        counts = np.maximum(words.counts, 1)
        sums = np.stack(
            [
                np.bincount(text_indices, gain[words.codes], len(texts))
                for gain in gains.T
            ]
        )
        # Words in a text are highly correlated, so divide by the square root of the word count.
        odds = np.exp((sums - sums.max(axis=0)) / np.sqrt(counts))
        scores = (
            np.bincount(text_indices, is_known[words.codes], len(texts))
            / counts
            / odds.sum(axis=0)
        )
        has_letters = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        labels = pa.array(self.languages).take(sums.argmax(axis=0))
        return [
            pc.if_else(has_letters, labels, UNDETERMINED),
            pc.if_else(has_letters, scores, 0.0),
        ]

    def _word_gains(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Compute each word's gain per language from the first backoff level with a match."""
        shape = (len(words), len(self.languages))
        gains, is_known = self.orders[_WHOLE_WORD].mean_gains(
            words, np.arange(len(words)), shape
        )
        for order in range(len(self.orders) - 1, _WHOLE_WORD, -1):
            unseen = np.flatnonzero(~is_known)
            word_indices, ngrams = _ngrams(words.take(unseen), order)
            ngram_gains, has_match = self.orders[order].mean_gains(
                ngrams, unseen[word_indices], shape
            )
            gains = gains + ngram_gains
            is_known = is_known | has_match
        return gains, is_known


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return rows of ``docs``, unchanged, that score at least ``min_score`` in a known language.

    An empty model cannot identify languages, so it only drops texts that contain no letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    predictions = model.predict(docs.selectExpr("struct(*) AS row", "text"))
    return predictions.filter(
        f"lang_pred != '{UNDETERMINED}' AND score >= {min_score}"
    ).select("row.*")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"], NOT_LETTERS)
        languages = batch["lang"].dictionary_encode()
        language_codes = np.repeat(
            languages.indices.to_numpy().astype(np.int64), words.counts
        )
        packed_keys, counts = np.unique(
            (language_codes << 32) + words.codes, return_counts=True
        )
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(packed_keys >> 32),
                "word": words.vocabulary.take(packed_keys & (2**32 - 1)),
                "count": counts,
            }
        )


def _count_features(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[pa.RecordBatch]:
    """Yield the input word counts and the n-gram counts derived from them."""
    for batch in split_batches(batches, "word"):
        words = batch.rename_columns(["lang", "feature", "count"])
        yield words.append_column("n", pa.repeat(_WHOLE_WORD, len(words)))
        languages = batch["lang"].dictionary_encode()
        language_codes = languages.indices.to_numpy().astype(np.int64)
        for order in range(1, max_order + 1):
            word_indices, ngrams = _ngrams(batch["word"], order)
            encoded_ngrams = ngrams.dictionary_encode()
            packed_keys = (
                language_codes[word_indices] << 32
            ) + encoded_ngrams.indices.to_numpy()
            encoded_keys = pa.array(packed_keys).dictionary_encode()
            sums = np.zeros(len(encoded_keys.dictionary), np.int64)
            np.add.at(
                sums,
                encoded_keys.indices.to_numpy(),
                batch["count"].to_numpy()[word_indices],
            )
            language_indices, ngram_indices = np.divmod(
                encoded_keys.dictionary.to_numpy(), 2**32
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(language_indices),
                    "feature": encoded_ngrams.dictionary.take(ngram_indices).cast(
                        pa.string()
                    ),
                    "count": sums,
                    "n": np.full(len(ngram_indices), order),
                }
            )


def _ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, pa.Array]:
    """Return (word indices, character n-grams), padding each word with a space at both ends."""
    data = np.frombuffer(b" %b " % b"  ".join(to_utf8_bytes(words)), np.uint8)
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    word_starts = sizes_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    word_indices, char_indices = expand_ranges(
        word_starts[:-1], np.maximum(word_starts[1:] - order + 1, word_starts[:-1])
    )
    starts = char_offsets[char_indices]
    stops = char_offsets[char_indices + order]
    buffers = map(
        pa.py_buffer,
        (sizes_to_offsets(stops - starts), data[expand_ranges(starts, stops)[1]]),
    )
    return word_indices, pa.LargeStringArray.from_buffers(len(word_indices), *buffers)
