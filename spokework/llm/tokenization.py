"""Batch tokenization of texts using a vocabulary file from the `tokenizers` library."""

import os
import re
import string
from array import array
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spokework.llm.arrays import expand_ranges, lengths_to_offsets

_REMEMBERED_WORDS = 1_000_000
_REMEMBERED_TOKENS = 8_000_000
_BEFORE_SPACE = re.compile(r"(?= )(?<=\S)")
_PROBE = "  It's 12 o'clock,\n\n\tcafé  time -- isn't\r\nit ? "
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = ".,;:!?"
_PLAIN_WORD = re.compile(f"( ?[{_LETTERS}]+)([{_MARKS}]?)")


def read_vocabulary(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from `directory`, which defaults to $TOKENIZER_DIR.

    The content is shipped with the job, so executors do not need access to the directory.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Caching tokenizer wrapper that adds no special tokens. Create one instance per task.

    Most vocabularies encode a word independently of its context, either without the surrounding
    whitespace or with its leading space. For those, each distinct word is encoded once and cached,
    and words of Latin letters skip the expensive normalization and pre-tokenization. Each fast path
    is enabled only if it reproduces the tokenizer's own ids on a set of probe strings.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_white_space = self._encodes_like_probe(_PROBE.split())
        self._cuts_before_spaces = self._encodes_like_probe(_BEFORE_SPACE.split(_PROBE))
        self._model = self._tokenizer.model
        self._mark_ids = {punct: self._ids(punct) for punct in ["", *_MARKS]}
        self._spelling = {
            ord(letter): self._prepared(letter) for letter in " " + _LETTERS
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = [
            prefix + _LETTERS + punct
            for prefix in ("", " ")
            for punct in self._mark_ids
        ]
        probes += [token.content for token in added_tokens]
        if any(self._word_ids(word) != self._ids(word) for word in probes):
            self._spelling = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into concatenated little-endian uint32 ids and per-text offsets."""
        if self._drops_white_space:
            words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        elif self._cuts_before_spaces:
            words = pa.array(
                map(_BEFORE_SPACE.split, texts.to_pylist()), pa.list_(pa.string())
            )
        else:
            encoded = [np.array(self._ids(text), "<u4") for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        dict_encoded = words.flatten().dictionary_encode()
        cache_idx = self._entries(dict_encoded.dictionary)
        word_idx = dict_encoded.indices.to_numpy()
        starts, stops = (
            np.asarray(self._offsets).take(idx) for idx in (cache_idx, cache_idx + 1)
        )
        lengths = (stops - starts).take(word_idx)
        ids = np.asarray(self._tokens, "<u4").take(
            expand_ranges(starts.take(word_idx), lengths)
        )
        return ids, lengths_to_offsets(lengths)[words.offsets.to_numpy()]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encodes_like_probe(self, parts: list[str]) -> bool:
        return [token for part in parts for token in self._ids(part)] == self._ids(
            _PROBE
        )

    def _prepared(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to `text`."""
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            text = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        return text

    def _word_ids(self, word: str) -> list[int]:
        if not (self._spelling and (word_match := _PLAIN_WORD.fullmatch(word))):
            return self._ids(word)
        tokens = self._model.tokenize(word_match[1].translate(self._spelling))
        return [token.id for token in tokens] + self._mark_ids[word_match[2]]

    def _forget(self) -> None:
        self._entry_of: dict[str, int] = {}
        self._tokens, self._offsets = array("I"), array("q", [0])

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any new words."""
        if (
            len(self._entry_of) > _REMEMBERED_WORDS
            or len(self._tokens) > _REMEMBERED_TOKENS
        ):
            self._forget()
        index_by_word = self._entry_of
        num_cached = len(self._entry_of)
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        cache_idx = np.array(
            [index_by_word.setdefault(word, len(index_by_word)) for word in words],
            np.int64,
        )
        for word in compress(words, (cache_idx >= num_cached).tolist()):
            self._tokens.fromlist(self._word_ids(word))
            self._offsets.append(len(self._tokens))
        return cache_idx
