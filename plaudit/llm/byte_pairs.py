"""Fast byte-level BPE tokenization for large corpora.

Produces the same token ids as the `tokenizers` library for a given tokenizer file, but several times faster: each
distinct word in a batch is encoded only once, and the merges run in `tiktoken`, built from the same vocabulary.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from plaudit.llm.texts import run_offsets, to_binary, to_bytes

DEFAULT_FILE = "byte_bpe_50k.json"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in the vocabulary. The rest map to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Delimits words that are encoded in a single call. No word can contain it, since text is always split at its space.
SEPARATOR = "<| |>"
# Fall back to `tokenizers` for words that are very long or contain characters at or above U+0800, where the two
# libraries may follow different Unicode versions.
LONGEST_PLAIN_BYTES = 256
BEYOND_PLAIN = r"[^\x{0}-\x{7FF}]"


@dataclass(frozen=True)
class BytePairEncoder:
    """Byte-level BPE encoder. The tokenizer JSON in `definition` ships with tasks, so executors don't need the file."""

    definition: str
    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> "BytePairEncoder":
        """Load a tokenizer file. Defaults to `DEFAULT_FILE` in the `$TOKENIZER_DIR` directory."""
        definition = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text("utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "the tokenizer must be a byte-level BPE without normalisation, numbered in merge order"
            )
        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {chr(b): b for b in PRINTABLE_BYTES} | {
            chr(256 + i): b for i, b in enumerate(non_printable)
        }
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        vocab = {
            token: rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special
        }
        return cls(
            definition,
            {
                bytes(map(char_to_byte.get, token)): rank
                for token, rank in vocab.items()
            },
            special,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        special = self.special | {
            SEPARATOR: max(*self.ranks.values(), *self.special.values()) + 1
        }
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text (0 if null). No special tokens are added."""
        data, lengths = to_bytes(texts)
        text_offsets = run_offsets(lengths)
        word_starts = _find_word_starts(data, text_offsets)
        words = (
            to_binary(data, np.diff(word_starts)).view(pa.string()).dictionary_encode()
        )
        tokens = self._encode_words(words.dictionary).take(words.indices)
        return tokens.values.to_numpy(), np.diff(
            tokens.offsets.to_numpy()[np.searchsorted(word_starts, text_offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        too_long = pc.greater(pc.binary_length(words), LONGEST_PLAIN_BYTES)
        needs_fallback = pc.or_(
            too_long, pc.match_substring_regex(words, BEYOND_PLAIN)
        ).to_numpy(zero_copy_only=False)
        joined = (
            to_bytes(
                pc.binary_join_element_wise(
                    words.filter(~needs_fallback), SEPARATOR, ""
                )
            )[0]
            .tobytes()
            .decode()
        )
        ids = (
            self._fast.encode_to_numpy(joined, allowed_special="all")
            if joined
            else np.empty(0, np.uint32)
        )
        ends = np.flatnonzero(ids == self._fast.max_token_value)
        fast_ids = pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )
        if not needs_fallback.any():
            return fast_ids
        fallback_ids = [
            self._general.encode(word, add_special_tokens=False).ids
            for word in words.filter(needs_fallback).to_pylist()
        ]
        return pa.concat_arrays([fast_ids, pa.array(fallback_ids, fast_ids.type)]).take(
            needs_fallback.argsort(kind="stable").argsort()
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    if (
        config["normalizer"]
        or config["truncation"]
        or model["type"] != "BPE"
        or model["dropout"]
    ):
        return False
    if any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config["added_tokens"]
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)]
        for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no token can span: text boundaries, and whitespace after a known non-whitespace character."""
    is_space = (data == 0x20) | (data == 0x0A)
    is_non_space = (data > 0x20) & (data < 0x7F)
    # Include the UTF-8 continuation byte of characters from U+00C0 to U+07FF.
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & is_non_space[:-1]
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)
