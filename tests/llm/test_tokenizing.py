"""Test TextEncoder's fast paths against full-text encoding by the tokenizers library."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from tallyhouse.llm.tokenizing import TextEncoder
from tests.llm.support import EDGE_CASE_TEXTS

# Synthetic tokenizer variants covering cases where an alphabetic word cannot be processed character by character.
TOKENIZER_VARIANTS = {
    "as given": {},
    "no normaliser": {"normalizer": None},
    "accents stripped": {"normalizer": normalizers.BertNormalizer()},
    "letters joined": {"normalizer": normalizers.Replace("ch", "k")},
    "cut at capitals": {
        "normalizer": None,
        "pre_tokenizer": pre_tokenizers.Split(Regex(r"\s+|[A-Z]"), "removed"),
    },
    "marked beginnings": {
        "pre_tokenizer": pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace("_")]
        )
    },
}


def load_word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def assert_same_ids(tokenizer: Tokenizer, tmp_dir) -> None:
    random = Random(3)
    characters = [*map(chr, range(0x530)), *"achst'. " * 60]
    texts = [*EDGE_CASE_TEXTS[:-1], "ΟΔΟΣ Straße camelCase much Church it's groxes"]
    texts += ["".join(random.choices(characters, k=200)) for _ in range(300)]
    tokenizer.save(f"{tmp_dir}/tokenizer.json")
    ids, counts = TextEncoder(f"{tmp_dir}/tokenizer.json").encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("variant", TOKENIZER_VARIANTS)
def test_ids_match_reference_across_unicode_scripts(tmp_path, variant):
    tokenizer = load_word_tokenizer()
    for component, replacement in TOKENIZER_VARIANTS[variant].items():
        setattr(tokenizer, component, replacement)
    assert_same_ids(tokenizer, tmp_path)


def test_added_token_matches_inside_words(tmp_path):
    tokenizer = load_word_tokenizer()
    tokenizer.add_tokens(["grox"])
    assert_same_ids(tokenizer, tmp_path)
