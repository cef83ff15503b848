"""Encode text as token ids using a Hugging Face `tokenizers` file."""

from dataclasses import replace
from functools import cached_property
from itertools import chain, compress, product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import DirectMappedCache, prefix_sums, concat_ranges
from tallyhouse.llm.words import TokenizedTexts, tokenize_whitespace

_CACHE_BITS = 22
_POOL_IDS = 1 << 23
_WORDS_PER_CALL = 256
_PUNCTUATION = ".,;:!?"
# Latin, Greek and Cyrillic letters. Unicode normalisation never composes these with the preceding letter.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_SPACING_PROBE = " Words,  in\tany\n\norder \x0b's\x0c1 23\r\n. . of the New York a\tb\nc\x0bd\x0ce\rf "


class TextEncoder:
    """Caching encoder that produces the same ids as the library does for whole texts, without adding special tokens.

    If the tokenizer ignores whitespace, words can be encoded independently. The library is then called only for
    words missing from this worker's cache, which is several times faster. Words made of plain letters go directly
    to the tokenizer's model, because pre-tokenizing them would take longer than encoding them.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._places: DirectMappedCache | None = None
        self._pool = np.empty(0, np.uint32)
        self._pooled = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._ignores_spacing:
            contents = [
                (content or b"").decode(errors="replace")
                for content in texts.cast(pa.binary()).to_pylist()
            ]
            encoded = [self._ids(content) for content in contents]
            return np.fromiter(chain.from_iterable(encoded), np.uint32), np.array(
                [len(ids) for ids in encoded]
            )
        if self._places is None or self._pooled > _POOL_IDS:
            self._places, self._pooled = DirectMappedCache(np.int64, _CACHE_BITS), 0
        words = self._without_final_marks(tokenize_whitespace(texts, lower=False))
        pool_refs = self._places.lookup(
            words.hashes, lambda miss_idx: self._learn(words, miss_idx)
        )
        counts = pool_refs & 0xFFFFFFFF
        return self._pool.take(concat_ranges(pool_refs >> 32, counts)), np.diff(
            prefix_sums(counts)[words.bounds]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        return self._ids(_SPACING_PROBE) == [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]

    @cached_property
    def _separate_marks(self) -> list[int]:
        """Code points of the punctuation marks that the pre-tokenizer splits from the end of a word."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        split_marks = [
            mark
            for mark in _PUNCTUATION
            if pre_tokenizer
            and pre_tokenizer.pre_tokenize_str(f"word{mark}")[-1][0] == mark
        ]
        separable_marks = [
            mark
            for mark in split_marks
            if self._ids(f"word{mark}") == self._ids(f"word {mark}")
        ]
        return [
            ord(mark)
            for mark in separable_marks
            if not any(mark in token.content for token in added_tokens)
        ]

    @cached_property
    def _plain_letters(self) -> dict[str, str]:
        """Letters that are preprocessed identically anywhere in a word, mapped to their model input form."""
        char_map = {letter: "".join(self._pieces(letter)) for letter in _LETTERS}

        def matches_char_map(word: str) -> bool:
            return self._pieces(word) == ["".join(map(char_map.get, word))]

        plain_map = {
            letter: char_map[letter]
            for letter in _LETTERS
            if matches_char_map(f"{letter}a{letter}{letter}")
        }
        probe = "".join(chain(plain_map, *product(ascii_letters, repeat=2)))
        has_added_words = any(
            token.content.isalpha()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return plain_map if matches_char_map(probe) and not has_added_words else {}

    def _pieces(self, word: str) -> list[str]:
        """Normalise and pre-tokenize a word into the pieces passed to the model."""
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        word = normaliser.normalize_str(word) if normaliser else word
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(word)]
            if pre_tokenizer
            else [word]
        )

    def _without_final_marks(self, words: TokenizedTexts) -> TokenizedTexts:
        """Split off separable trailing punctuation after a letter, so that a word is not cached once per mark."""
        is_letter = (words.data[words.ends - 2] | 0x20) - np.uint8(ord("a")) < 26
        split_idx = np.flatnonzero(
            is_letter & np.isin(words.data[words.ends - 1], self._separate_marks)
        )
        offsets = words.ends[split_idx] - 1
        bounds = words.bounds + np.searchsorted(split_idx, words.bounds)
        starts = np.insert(words.starts, split_idx + 1, offsets)
        ends = np.insert(words.ends, split_idx, offsets)
        return replace(words, starts=starts, ends=ends, bounds=bounds)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: TokenizedTexts, miss_idx: np.ndarray) -> np.ndarray:
        """Encode uncached words into the pool and return `pool_offset << 32 | token_count` for each."""
        spans = zip(
            words.starts[miss_idx].tolist(), words.ends[miss_idx].tolist(), strict=True
        )
        new_words = [
            words.original[start:end].decode(errors="replace") for start, end in spans
        ]
        is_plain = np.fromiter(
            map(frozenset(self._plain_letters).issuperset, new_words),
            bool,
            len(new_words),
        )
        pool_refs = np.empty(len(new_words), np.int64)
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_any),
        ):
            pool_refs[mask] = self._add_to_pool(
                *encode(list(compress(new_words, mask.tolist())))
            )
        return pool_refs

    def _encode_plain(self, words: list[str]) -> tuple[list[int], list[int]]:
        tokenize = self._tokenizer.model.tokenize
        translation_table = str.maketrans(self._plain_letters)
        ids, counts = [], []
        for word in words:
            tokens = tokenize(word.translate(translation_table))
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        return ids, counts

    def _encode_any(self, words: list[str]) -> tuple[list[int], list[int]]:
        ids, counts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return ids, counts

    def _add_to_pool(self, ids: list[int], counts: list[int]) -> np.ndarray:
        lengths = np.array(counts, np.int64)
        offset = self._pooled
        self._pooled += len(ids)
        if self._pooled > len(self._pool):
            self._pool = np.concatenate(
                [self._pool[:offset], np.zeros(len(ids) + offset // 2, np.uint32)]
            )
        self._pool[offset : self._pooled] = ids
        return (offset + prefix_sums(lengths)[:-1]) << 32 | lengths
