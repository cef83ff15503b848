"""Test passage deduplication against a brute-force reference."""

import re
from itertools import groupby

from tallyhouse.llm.passages import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    documents,
    replace_random_words,
    generate_words,
    build_shingles,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows


def repeated_characters(
    texts: dict[int, str | None], window_size: int
) -> dict[int, set[int]]:
    removed_offsets = {doc_id: set() for doc_id in texts}
    first_doc_by_hash = {}
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        word_spans = [
            match.span() for match in re.finditer(r"[^\x20\x09-\x0D]+", text or "")
        ]
        for i in range(len(words) - window_size + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[i : i + window_size])), doc_id
                )
                != doc_id
            ):
                removed_offsets[doc_id].update(
                    range(word_spans[i][0], word_spans[i + window_size - 1][1])
                )
        for line in re.finditer(r"\S.*\S", text or "", re.ASCII):
            if len(split_words(line[0])) >= window_size:
                paragraphs[doc_id, *line.span()] = build_shingles(line[0])
    for paragraph_key, canonical_key in brute_force_clusters(paragraphs, "0.8").items():
        if paragraph_key != canonical_key:
            removed_offsets[paragraph_key[0]].update(range(*paragraph_key[1:]))
    return removed_offsets


def test_removed_passages_match_brute_force(strained):
    paragraph = generate_words(1, 90)
    passage = generate_words(2, 50)
    footer = " ".join(generate_words(3, 49))
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1][:5000]]
    for seed in range(10, 22):
        unique_parts = [
            " ".join(["Ünï", *generate_words(100 * seed + part, 20 + 25 * part)])
            for part in range(3)
        ]
        texts.append(
            "\n".join(
                [
                    unique_parts[0],
                    "  " + " ".join(replace_random_words(paragraph, seed, seed % 5)),
                    "",
                    unique_parts[2],
                ]
            )
        )
        texts.append(
            f"🙂 {unique_parts[1]} {' '.join(passage[:seed])}\n{' '.join(passage[seed:]).upper()} end{seed}"
        )
        texts.append(f"short{seed}\n{footer}\nlast{seed}")
    texts.append("\n".join([" ".join(generate_words(4, 60))] * 3))
    removed_offsets = repeated_characters(dict(enumerate(texts)), 50)
    assert [
        bool(removed_offsets[doc_id]) for doc_id in (13, 14, 15, len(texts) - 1)
    ] == [True, True, False, True]

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        offsets = removed_offsets.get(doc_id, set())
        spans = [
            list(run)
            for _, run in groupby(
                enumerate(sorted(offsets)), lambda pair: pair[1] - pair[0]
            )
        ]
        remaining_text = text and "".join(
            character for i, character in enumerate(text) if i not in offsets
        )
        return (
            doc_id,
            remaining_text,
            [(run[0][1], run[-1][1] + 1) for run in spans],
            len(offsets),
            bool(offsets),
        )

    rows = [*enumerate(texts), (13, texts[13]), (10, texts[10]), (None, texts[13])]
    actual = collect_rows(remove_repeated_passages(documents(strained, rows)))
    assert_rows_equal(
        [(*row[:2], list(map(tuple, row[2])), *row[3:]) for row in actual],
        [build_expected_row(*row) for row in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
