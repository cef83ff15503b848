"""Text templates: token sequences with numbers, names and units replaced by typed placeholders."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.arrays import mix64, prefix_sums
from tallyhouse.llm.words import span_hashes, tokenize_alphanumeric

LITERAL, NUMBER, UNIT, NAME = range(4)
_MIN_LITERALS = 3

# English numbers written as words.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen half
"""
# Units of length, mass, volume, time, speed, money, proportion, temperature, energy and data.
# These are treated as units only when they follow a number.
UNIT_WORDS = """
mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer kilometers metre metres kilometre
kilometres inch inches ft foot feet yard yards mile miles
mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
mph kph knots
cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
percent
degree degrees celsius fahrenheit kelvin
joule joules calorie calories watt watts kw kwh volt volts
byte bytes kb mb gb tb
"""
# English words that often start a sentence or question, so are not treated as names when capitalised.
OPENING_WORDS = """
a after all an and answer are as assume at because before both but by calculate can choose compute consider could
determine did do does during each every explain find for from given has have he her his how if in is it its let my
no not now of on once or our question select she should since so solve some suppose that the their then there these
they this those to today was we were what when where which while who whose why will with would yesterday you your
"""


@dataclass(frozen=True)
class Templates:
    """Template tokens for a batch of texts. Text i has the tokens in `bounds[i]:bounds[i + 1]`.

    Each token is a literal word or a typed placeholder. `values` holds the hash of each token's source words.
    """

    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def window_hashes(self, starts: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        """Hash each token window, ignoring placeholder values.

        Windows with too few literals, such as table rows, would match anything, so their hashes include the values.
        """
        is_literal = self.kinds == LITERAL
        stops = starts + width
        placeholder_hashes = mix64(np.arange(NAME + 1, dtype=np.uint64))
        hashes = span_hashes(
            np.where(is_literal, self.values, placeholder_hashes[self.kinds]),
            starts,
            stops,
        )
        cumulative_literals = prefix_sums(is_literal)
        ambiguous_idx = np.flatnonzero(
            cumulative_literals[stops] - cumulative_literals[starts] < _MIN_LITERALS
        )
        if len(ambiguous_idx):
            hashes[ambiguous_idx] = span_hashes(
                self.values, starts[ambiguous_idx], stops[ambiguous_idx]
            )
        return hashes


def parse_templates(texts: pa.Array) -> tuple[Templates, Templates]:
    """Parse texts into templates with and without name placeholders for capitalised words, ignoring punctuation.

    The second variant is case-insensitive. "1,250.50" becomes a single placeholder, as does the name "Mary Jane".
    """
    words, is_capitalised = tokenize_alphanumeric(texts)
    lexicon_index, lexicon_kinds = _build_word_kind_lookup()
    word_kinds = lexicon_kinds[lexicon_index.get_indexer(words.hashes)]
    has_previous = np.ones(len(word_kinds) + 1, bool)
    has_previous[words.bounds] = False
    has_previous = has_previous[:-1]

    base_kinds = np.zeros(len(word_kinds), np.int8)
    base_kinds[
        (words.data[words.starts] - np.uint8(ord("0")) < 10) | (word_kinds == NUMBER)
    ] = NUMBER
    base_kinds[
        (word_kinds == UNIT) & has_previous & (np.roll(base_kinds, 1) == NUMBER)
    ] = UNIT
    named_kinds = np.where(
        is_capitalised & (base_kinds == LITERAL) & (word_kinds != LITERAL),
        np.int8(NAME),
        base_kinds,
    )

    def merge_placeholders(kinds: np.ndarray) -> Templates:
        merge_idx = np.flatnonzero(
            has_previous & (kinds != LITERAL) & (kinds == np.roll(kinds, 1))
        )
        separators = np.frombuffer(words.original, np.uint8)[
            words.starts[merge_idx] - 1
        ]
        can_merge = np.where(
            kinds[merge_idx] == NAME,
            separators == ord(" "),
            np.isin(separators, list(b".,")),
        )
        merge_idx = merge_idx[
            can_merge & (words.starts[merge_idx] == words.ends[merge_idx - 1] + 1)
        ]
        token_starts = np.delete(np.arange(len(kinds)), merge_idx)
        values = words.hashes[token_starts]
        slots = np.searchsorted(token_starts, merge_idx) - 1
        np.add.at(
            values,
            slots,
            mix64(
                words.hashes[merge_idx]
                + (merge_idx - token_starts[slots]).view(np.uint64)
            ),
        )
        return Templates(
            kinds[token_starts], values, np.searchsorted(token_starts, words.bounds)
        )

    return merge_placeholders(named_kinds), merge_placeholders(base_kinds)


@cache
def _build_word_kind_lookup() -> tuple[pd.Index, np.ndarray]:
    """Return the hashes and kinds of the listed words, with a trailing NAME entry as the default for other words."""
    words, _ = tokenize_alphanumeric(
        pa.array([OPENING_WORDS, NUMBER_WORDS, UNIT_WORDS])
    )
    return pd.Index(words.hashes), np.repeat(
        np.int8([LITERAL, NUMBER, UNIT, NAME]), [*words.counts, 1]
    )
