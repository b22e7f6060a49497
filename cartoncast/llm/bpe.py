"""Streaming encoder and decoder for byte-level BPE.

Later input can only change earlier tokens within a bounded distance, determined by the merge list
(Berglund and van der Merwe 2023). The encoder computes that lookahead and buffers at most about twice as many
bytes. Normalization and pre-tokenization are delegated to the ``tokenizers`` library so that Unicode handling
matches it exactly; merging and decoding are implemented here.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable
from itertools import repeat

from tokenizers import Tokenizer

# Number of characters read per block.
_BLOCK_SIZE = 2048
# Maximum lookahead, in characters, that the pre-tokenizer patterns need to find a word boundary, e.g. for "'ll".
_PATTERN_LOOKAHEAD = 2
_NO_MERGE_RANK = 1 << 29


class Vocabulary:
    """The tokens and merges of a byte-level BPE ``tokenizer.json``, with an optional end-of-word suffix."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        validate_byte_level_bpe(spec)
        model, alphabet = spec["model"], byte_alphabet()
        ids = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.spellings = {
            token_id: token for token, token_id in (ids | self.special_ids).items()
        }
        self.has_decoder = spec["decoder"] is not None
        self.byte_ids = {symbol: ids[symbol] for symbol in alphabet}
        self.last_byte_ids = {
            symbol: ids[symbol + self.word_end] for symbol in alphabet
        }
        self.text_steps = Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        rules = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._merged = [merged for _, _, merged in rules]
        self.n_bytes = dict.fromkeys(
            [*self.byte_ids.values(), *self.last_byte_ids.values()], 1
        )
        for left, right, merged in rules:
            if (
                left not in self.n_bytes
                or right not in self.n_bytes
                or merged in self.n_bytes
            ):
                raise ValueError(
                    "the lookahead is bounded only if each token is made once, from earlier tokens"
                )
            self.n_bytes[merged] = self.n_bytes[left] + self.n_bytes[right]
        self.lookahead = compute_lookahead_bytes(rules, self.n_bytes)

    def merge(self, symbols: str, ends_word: bool) -> list[int]:
        """Apply BPE merges to a string of byte-alphabet symbols: lowest rank first, then leftmost."""
        tokens = list(map(self.byte_ids.__getitem__, symbols))
        if ends_word:
            tokens[-1] = self.last_byte_ids[symbols[-1]]
        get_rank = self._ranks.get
        ranks = list(map(get_rank, zip(tokens, tokens[1:]), repeat(_NO_MERGE_RANK)))
        while ranks and (rank := min(ranks)) != _NO_MERGE_RANK:
            pos = ranks.index(rank)
            tokens[pos] = token = self._merged[rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], token), _NO_MERGE_RANK)
            if pos < len(ranks):
                ranks[pos] = get_rank((token, tokens[pos + 1]), _NO_MERGE_RANK)
        return tokens


def compute_lookahead_bytes(
    rules: list[tuple[int, int, int]], n_bytes: dict[int, int]
) -> int:
    """Return the bytes of lookahead needed to finalize a token. Rules are (left, right, merged) in rank order.

    Unseen input determines whether a merge consumes its left token. That in turn affects any later merge whose
    right operand starts with that token, and so on. The longest such chain is found by scanning rules in reverse.
    """
    left_child = {merged: left for left, _, merged in rules}
    max_chain_bytes: dict[int, int] = {}
    for left, token, _ in reversed(rules):
        chain_bytes = n_bytes[left] + max_chain_bytes.get(left, 0)
        while token is not None:
            max_chain_bytes[token] = max(max_chain_bytes.get(token, 0), chain_bytes)
            token = left_child.get(token)
    # Add one for the last byte read, whose token can still change if it ends the word.
    return max(max_chain_bytes.values(), default=0) + 1


class StreamEncoder:
    """Encode text in chunks of any size, emitting token ids as soon as later input cannot change them.

    Keeps three small buffers: raw text that may start a special token or precede a combining mark, normalized
    text with unresolved word boundaries, and the bytes within the lookahead. Only a contiguous run of combining
    marks is buffered in full, because Unicode normalization may reorder it.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self.window = 2 * vocabulary.lookahead + max(vocabulary.n_bytes.values())
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._split_specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        self._special_length = max(map(len, special_tokens), default=1)
        normalizer = vocabulary.text_steps.normalizer
        self._normalize = normalizer.normalize_str if normalizer is not None else str
        self._split_words = vocabulary.text_steps.pre_tokenizer.pre_tokenize_str
        self._raw = self._normalized = self._letters = ""

    @property
    def held(self) -> int:
        """Number of buffered characters and bytes."""
        return len(self._raw) + len(self._normalized) + len(self._letters)

    def encode(self, text: str) -> array:
        """Encode a complete text into token ids."""
        ids = array("I")
        for start in range(0, len(text), _BLOCK_SIZE):
            ids.fromlist(
                self.feed(
                    text[start : start + _BLOCK_SIZE], start + _BLOCK_SIZE >= len(text)
                )
            )
        return ids

    def feed(self, chunk: str, last: bool = False) -> list[int]:
        """Return the token ids finalized by this chunk. Set ``last`` to flush the buffers and reset the state."""
        *segments, raw = self._split_specials(self._raw + chunk)
        ids = []
        for i in range(0, len(segments), 2):
            ids += self._feed_words(segments[i], True)
            ids.append(self._vocabulary.special_ids[segments[i + 1]])
        split_pos = len(raw) if last else max(len(raw) - self._special_length, 0)
        while 0 < split_pos < len(raw) and _composes_with_previous(raw[split_pos]):
            split_pos -= 1
        self._raw = raw[split_pos:]
        return ids + self._feed_words(raw[:split_pos], last)

    def _feed_words(self, raw: str, last: bool) -> list[int]:
        text = self._normalized + self._normalize(raw)
        ids, self._normalized = [], ""
        for symbols, (start, end) in self._split_words(text):
            if not last and end + _PATTERN_LOOKAHEAD >= len(text):
                # A long word is a run of one character class, so its last few characters suffice to resume matching.
                resume_pos = max(start, end - 2 * _PATTERN_LOOKAHEAD)
                self._normalized = text[resume_pos:]
                return ids + self._feed_letters(
                    symbols[: len(text[start:resume_pos].encode())], False
                )
            ids += self._feed_letters(symbols, True)
        return ids

    def _feed_letters(self, symbols: str, ends_word: bool) -> list[int]:
        """Merge one window at a time, emitting the tokens that are followed by the full lookahead."""
        vocabulary = self._vocabulary
        symbols, ids = self._letters + symbols, []
        while len(symbols) > self.window:
            tokens = vocabulary.merge(symbols[: self.window], False)
            pending_bytes = 0
            while pending_bytes < vocabulary.lookahead:
                pending_bytes += vocabulary.n_bytes[tokens.pop()]
            ids += tokens
            symbols = symbols[self.window - pending_bytes :]
        self._letters = "" if ends_word else symbols
        return ids + vocabulary.merge(symbols, True) if ends_word else ids


class StreamDecoder:
    """Decode token ids in chunks of any size, buffering incomplete UTF-8 sequences.

    Invalid sequences become U+FFFD and unknown ids are skipped. If the tokenizer file defines no decoder, the
    raw token strings are joined with spaces; set ``readable`` to decode them to text anyway.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False) -> None:
        self._spaced = not (readable or vocabulary.has_decoder)
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_alphabet())}
        self._bytes = {}
        for token_id, token in vocabulary.spellings.items():
            if self._spaced or token in vocabulary.special_ids:
                self._bytes[token_id] = b" " * self._spaced + token.encode()
            else:
                stem = token.removesuffix(vocabulary.word_end)
                self._bytes[token_id] = bytes(
                    map(symbol_to_byte.__getitem__, stem)
                ) + b" " * (stem != token)
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._at_start = True

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """Return the text completed by these token ids. Set ``last`` to flush the buffer and reset the state."""
        data = b"".join(map(self._bytes.get, ids, repeat(b"")))
        offset = int(self._spaced and self._at_start)
        self._at_start = last or (self._at_start and not data)
        return self._utf8.decode(data[offset:], last)


def byte_alphabet() -> list[str]:
    """Return each byte's symbol: its Latin-1 character if visible, otherwise the next code point from U+0100."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(fallback_codes))
        for byte in range(256)
    ]


def validate_byte_level_bpe(spec: dict) -> None:
    """Raise ``ValueError`` unless the tokenizer is plain byte-level BPE that encodes each word independently."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or any(options)
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers without a prefix space are supported"
        )


def _composes_with_previous(character: str) -> bool:
    """Check for a combining mark or Hangul vowel or final, which may compose with the previous character."""
    return (
        unicodedata.category(character)[0] == "M" or "\u1160" <= character <= "\u11ff"
    )
