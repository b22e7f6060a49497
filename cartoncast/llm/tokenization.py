"""Tokenize and detokenize documents. Token ids are packed as little-endian uint32 values in a binary column."""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cartoncast.llm.bpe import (
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    validate_byte_level_bpe,
)
from cartoncast.llm.workers import (
    Batches,
    to_byte_buffers,
    from_byte_buffers,
    cache_per_worker,
    rebatch_by_bytes,
)
from cartoncast.sources.files import Location

ID_BYTES = 4

_ENCODED_SCHEMA = "doc_id bigint, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_BATCH_BYTES = 2 << 20
_IDS_PER_CHUNK = 1 << 16
_WORDS_PER_BATCH = 64
_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_BYTES = 32

# Takes UTF-8 words and returns the packed token ids for each word.
WordEncoder = Callable[[list[bytes]], Iterable[bytes]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the TOKENIZER_DIR environment variable)."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document with the streaming encoder and return ``doc_id`` and ``ids``.

    No tokens are added, and there is no truncation or padding. Null or empty text produces no tokens. A special
    token appearing literally in the text is encoded as that token. Rows are processed independently, so duplicates
    and null document ids are preserved. Other columns are ignored. Empty input produces empty output.
    """
    return _select_text_bytes(docs).mapInArrow(
        _make_encoder(docs.sparkSession, tokenizer_path, streaming_word_encoder),
        _ENCODED_SCHEMA,
    )


def encode_with_library(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize like ``encode_documents``, but encode uncached words with the ``tokenizers`` library."""
    return _select_text_bytes(docs).mapInArrow(
        _make_encoder(docs.sparkSession, tokenizer_path, library_word_encoder),
        _ENCODED_SCHEMA,
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``; see ``StreamDecoder``. Null ``ids`` are treated as empty."""
    ids_df = encoded_df.selectExpr(
        "CAST(doc_id AS BIGINT)", "coalesce(ids, X'') AS ids"
    )
    return ids_df.mapInArrow(
        _make_decoder(encoded_df.sparkSession, tokenizer_path, readable),
        _DECODED_SCHEMA,
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents``, using one Python worker per task instead of two."""
    encode = _make_encoder(docs.sparkSession, tokenizer_path, streaming_word_encoder)
    decode = _make_decoder(docs.sparkSession, tokenizer_path, readable)
    return _select_text_bytes(docs).mapInArrow(
        lambda batches: decode(encode(batches)), _DECODED_SCHEMA
    )


def streaming_word_encoder(spec: str) -> WordEncoder:
    """Create a word encoder backed by a ``StreamEncoder`` for the given tokenizer JSON."""
    encode = StreamEncoder(Vocabulary(spec)).encode
    return lambda words: [encode(word.decode()).tobytes() for word in words]


def library_word_encoder(spec: str) -> WordEncoder:
    """Create a word encoder backed by the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Avoid oversubscribing the CPU: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(words: list[bytes]) -> Iterable[bytes]:
        for start in range(0, len(words), _WORDS_PER_BATCH):
            texts = list(map(bytes.decode, words[start : start + _WORDS_PER_BATCH]))
            for encoding in tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

    return encode


class CachingEncoder:
    """Splits text into words at boundaries that no token can span, and keeps their token ids in a bounded cache."""

    def __init__(self, spec: str, encode_words: WordEncoder) -> None:
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}
        special_token_chars = set(
            "".join(token["content"] for token in json.loads(spec)["added_tokens"])
        )
        self._is_gap = _build_byte_mask(set(" \n.,;:!?") - special_token_chars)
        self._is_letter = _build_byte_mask(string.ascii_letters)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each UTF-8 text."""
        data, offsets = to_byte_buffers(texts)
        boundaries = self._cuts(data, offsets)
        words = from_byte_buffers(data, boundaries).dictionary_encode()
        ids, id_offsets = to_byte_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return from_byte_buffers(ids, id_offsets[boundaries.searchsorted(offsets)])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: text boundaries, punctuation after a letter, and whitespace after known non-whitespace."""
        delimiters = np.flatnonzero(self._is_gap[data[3:]]) + 3
        # In UTF-8, all non-ASCII whitespace starts with byte C2 or E1 to E3.
        after_space = (
            (data[delimiters - 1] <= 32)
            | (data[delimiters - 2] == 0xC2)
            | (data[delimiters - 3] >> 2 == 0xE0 >> 2)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[delimiters] = np.where(
            data[delimiters] <= 32, ~after_space, self._is_letter[data[delimiters - 1]]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, words))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        # Evict the newest entries first, since frequent words tend to be cached early.
        for _ in range(
            min(len(self._known) + len(cache_misses) - _CACHED_WORDS, len(self._known))
        ):
            self._known.popitem()
        for i, encoded in zip(
            cache_misses, self._encode_words([words[i] for i in cache_misses])
        ):
            ids[i] = encoded
            if len(words[i]) <= _MAX_CACHED_WORD_BYTES:
                self._known[words[i]] = encoded
        return pa.array(ids, pa.binary())


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT)",
        "CAST(make_valid_utf8(coalesce(text, '')) AS BINARY) AS data",
    )


def _make_encoder(
    spark: SparkSession, path: str, word_encoder: Callable[[str], WordEncoder]
) -> Callable:
    get_encoder = cache_per_worker(
        spark,
        lambda spec: CachingEncoder(spec, word_encoder(spec)),
        _read_tokenizer(spark, path),
    )

    def encode(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_encoder().encode(batch["data"])}
            )

    return encode


def _make_decoder(spark: SparkSession, path: str, readable: bool) -> Callable:
    get_decoder = cache_per_worker(
        spark,
        lambda spec: StreamDecoder(Vocabulary(spec), readable),
        _read_tokenizer(spark, path),
    )

    def decode_ids(packed_ids: bytes) -> str:
        ids = np.frombuffer(packed_ids, "<u4")
        feed = get_decoder().feed
        parts = [
            feed(ids[start : start + _IDS_PER_CHUNK].tolist())
            for start in range(0, len(ids), _IDS_PER_CHUNK)
        ]
        return "".join(parts) + feed([], last=True)

    def decode(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES, "ids"):
            yield batch.append_column(
                "text",
                pa.array(list(map(decode_ids, batch["ids"].to_pylist())), pa.string()),
            )

    return decode


def _read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read and validate the tokenizer JSON. A path without a scheme is local to the machine that submits the job."""
    spec = Location(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    ).read_text()
    validate_byte_level_bpe(json.loads(spec))
    return spec
