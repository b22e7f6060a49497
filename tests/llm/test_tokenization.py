"""Test the streaming encoder and decoder against the ``tokenizers`` library."""

import hashlib
import json
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartoncast.llm import tokenization
from cartoncast.llm.bpe import StreamDecoder, StreamEncoder, Vocabulary, byte_alphabet
from cartoncast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_round_trip

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
# Contractions, special tokens, unusual whitespace, combining accents, Hangul jamo, and letters that expand when lowercased.
FRAGMENTS = [
    *"the re ll s ' . , ! < |> 12 <|endoftext|> <|startoftext|> <|ENDOFTEXT|> </w> e é ΟΣ İ 😀 漢".split(),
    *map(
        chr,
        [
            32,
            32,
            32,
            10,
            9,
            0,
            0x1C,
            0x85,
            0xA0,
            0x2003,
            0x3000,
            0x301,
            0x323,
            0x338,
            0x1100,
            0x1161,
            0x11A8,
        ],
    ),
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


@cache
def loaded(name: str) -> tuple[str, Tokenizer, Vocabulary, StreamDecoder]:
    spec = Path(tokenization.resolve_tokenizer_path(name)).read_text()
    vocabulary = Vocabulary(spec)
    return spec, Tokenizer.from_str(spec), vocabulary, StreamDecoder(vocabulary)


def reference_token_ids(name: str, text: str) -> list[int]:
    return loaded(name)[1].encode(text, add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, max_examples=400)
@given(TEXTS, st.integers(1, 20))
def test_streaming_matches_reference_for_any_chunk_size(name, text, chunk_size):
    _, reference_tokenizer, vocabulary, decoder = loaded(name)
    encoder = StreamEncoder(vocabulary)
    ids = [
        token
        for start in range(0, len(text), chunk_size)
        for token in encoder.feed(text[start : start + chunk_size])
    ]
    ids += encoder.feed("", last=True)
    assert ids == reference_token_ids(name, text)
    decoded = "".join(decoder.feed([token]) for token in ids) + decoder.feed(
        [], last=True
    )
    assert decoded == reference_tokenizer.decode(ids, skip_special_tokens=False)


@PARAMETRIZE_TOKENIZERS
def test_caching_encoder_matches_reference(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHED_WORDS", 50)
    rng, spec = random.Random(0), loaded(name)[0]
    encoder = tokenization.CachingEncoder(spec, tokenization.library_word_encoder(spec))
    for _ in range(30):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(100)
        ]
        encoded = encoder.encode(pa.array(texts).cast(pa.binary())).to_pylist()
        assert encoded == [
            pack_token_ids(reference_token_ids(name, text)) for text in texts
        ]


@PARAMETRIZE_TOKENIZERS
@pytest.mark.parametrize("letters", ["a", "etaoinsh", "!-.'"])
def test_encodes_very_long_word_with_bounded_buffer(name, letters):
    encoder = StreamEncoder(loaded(name)[2])
    text = "".join(random.Random(0).choices(letters, k=12_000))
    ids = []
    for start in range(0, len(text), 100):
        ids += encoder.feed(text[start : start + 100])
        assert encoder.held <= encoder.window + 30 < 1500
    assert ids + encoder.feed("", last=True) == reference_token_ids(name, text)


def test_lookahead_covers_chained_merges():
    # Adjacent-pair merges are ranked right to left, so the last character determines every earlier merge.
    letters = "abcdefgh"
    spec = json.loads(loaded(BYTE_TOKENIZER)[0])
    merges = [[left, right] for left, right in zip(letters, letters[1:])][::-1]
    tokens = byte_alphabet() + ["".join(pair) for pair in merges]
    spec["model"] |= {
        "merges": merges,
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
    }
    vocabulary = Vocabulary(json.dumps(spec))
    assert vocabulary.merge(letters, True)[0] != vocabulary.merge(letters[:-1], True)[0]
    assert vocabulary.lookahead == len(letters)
    spec["model"]["merges"] += merges[:1]
    with pytest.raises(ValueError, match="lookahead"):
        Vocabulary(json.dumps(spec))


def test_decoder_buffers_partial_utf8_and_replaces_invalid_sequences():
    _, reference_tokenizer, vocabulary, _ = loaded(BYTE_TOKENIZER)
    decoder, (*prefix_ids, last_id) = StreamDecoder(vocabulary), reference_token_ids(
        BYTE_TOKENIZER, "😀"
    )
    assert prefix_ids and (
        decoder.feed(prefix_ids),
        decoder.feed([last_id, 10**6]),
    ) == ("", "😀")
    assert (
        decoder.feed(prefix_ids, last=True)
        == reference_tokenizer.decode(prefix_ids)
        == "\N{REPLACEMENT CHARACTER}"
    )
    readable_decoder = StreamDecoder(loaded(WORD_TOKENIZER)[2], readable=True)
    assert (
        readable_decoder.feed(
            reference_token_ids(WORD_TOKENIZER, "Café  OLÉ"), last=True
        )
        == "café olé "
    )


def test_sample_documents_match_reference(spark, data_dir, sample_texts):
    expected = {}
    for doc_id, text in sample_texts.items():
        ids = reference_token_ids(WORD_TOKENIZER, text)
        decoded = (
            loaded(WORD_TOKENIZER)[1].decode(ids, skip_special_tokens=False).encode()
        )
        expected[doc_id] = (
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )
    assert {
        row[0]: row[1:] for row in token_round_trip(spark, data_dir).collect()
    } == expected


def test_round_trips_edge_cases_and_empty_input(awkward, awkward_docs, no_docs):
    path = tokenization.resolve_tokenizer_path(BYTE_TOKENIZER)
    decoded = tokenization.decode_documents(
        tokenization.encode_documents(awkward_docs, path), path
    )
    assert Counter(map(tuple, decoded.drop("ids").collect())) == Counter(
        (row[0], row[1] or "") for row in awkward
    )
    assert (
        tokenization.decode_documents(
            tokenization.encode_documents(no_docs, path), path
        ).collect()
        == []
    )
