import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, get_physical_plan, collect_sorted_tuples
from wakeline.llm import corpus
from wakeline.llm.texts import (
    NON_WHITESPACE_CLASSES,
    ALNUM_CLASSES,
    ALNUM_PUNCTUATION_CLASSES,
    Words,
    folded,
    iter_slices,
)

TEXTS = st.lists(
    st.text("aaaab1é.! \n\x0b\x00\x1c", max_size=40), min_size=1, max_size=6
)


@pytest.mark.parametrize(
    "kinds, pattern",
    [
        (NON_WHITESPACE_CLASSES, r"[^\x20\x09-\x0D]+"),
        (ALNUM_CLASSES, "[ab1é]+"),
        (ALNUM_PUNCTUATION_CLASSES, r"[ab1é]+|[.!\x00\x1c]+"),
    ],
    ids=["spaces", "letters", "punctuation"],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_word_hashes_match_iff_words_are_equal(kinds, pattern, texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], kinds)
    expected = [re.findall(pattern, text) for text in texts]
    assert [end - start for start, end in zip(words.bounds, words.bounds[1:])] == list(
        map(len, expected)
    )
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * n + "b" + "a" * (99 - n) for n in range(100)]
    assert (
        len(set(Words.of(pa.array(variants), NON_WHITESPACE_CLASSES).hashes())) == 100
    )


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["", "x" * 25, "abc", "", "abcdefg", "y" * 10, ""])
    assert [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 10)] == [
        ["", "x" * 25],
        ["abc", "", "abcdefg"],
        ["y" * 10],
        [""],
    ]
    assert not list(iter_slices(texts[:0]))


def test_normalization_lowercases_and_replaces_typographic_punctuation():
    assert folded(pa.array(["“ÉTÉ”—Ok!"])).to_pylist() == [" été  ok!"]


def test_broadcasts_doc_ids_only_within_threshold(spark, as_if_large, monkeypatch):
    docs_df = documents(spark, "abcdef")
    monkeypatch.setattr(corpus, "BROADCAST_IDS", 2)
    for count in (2, 3):
        filtered_df = docs_df.join(
            corpus.materialize_doc_ids(docs_df.filter(f"doc_id < {count}")),
            "doc_id",
            "left_semi",
        )
        assert ("Broadcast" in get_physical_plan(filtered_df)) == (count == 2)
        assert collect_sorted_tuples(filtered_df) == list(enumerate("abc"[:count]))
