"""Tests comparing the backtracking encoder and the decoder with the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from watchfloor.llm import pieces
from watchfloor.llm.queries import piece_round_trip

MODEL_PATH = pieces.default_model_path()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


def test_encoder_matches_reference_on_texts_requiring_backtracking():
    rng = random.Random(0)
    vocabulary = [
        REFERENCE_TOKENIZER.id_to_piece(token_id)
        for token_id in range(REFERENCE_TOKENIZER.vocab_size())
    ]
    texts = [
        "".join(rng.choices(vocabulary, k=rng.randrange(1, 9))) for _ in range(5000)
    ]
    texts += [
        "".join(rng.choices("ab  ▁=-.\r\n😀\U0010ffff", k=40)) for _ in range(1000)
    ]
    runs = [
        pattern * repeats for pattern in (" ", "=", "a", "ab") for repeats in range(70)
    ]
    texts += [*runs, *(f"{run}x" for run in runs)]
    encoded = pieces.Encoder(pieces.read_model(MODEL_PATH)).encode(pa.array(texts))
    assert encoded.to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_decoder_matches_reference_on_random_token_ids():
    rng = random.Random(0)
    token_ids = [0, 1, 2, 259, 264, 28705, 500, *range(3, 259, 3), 258]
    sequences = [rng.choices(token_ids, k=rng.randrange(1, 7)) for _ in range(5000)]
    decoded = pieces.Decoder(pieces.read_model(MODEL_PATH)).decode(
        pa.array(sequences, pa.list_(pa.int32()))
    )
    assert decoded == REFERENCE_TOKENIZER.decode(sequences)


def test_read_model_rejects_unsupported_normalization(tmp_path):
    model = pieces.read_model(MODEL_PATH)
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="white space"):
        pieces.read_model(tmp_path / "other.model")
