import base64
import hashlib
import os
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    create_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wakeline.llm import prefix_tables
from wakeline.llm.prefix_bpe import DEFAULT_RANKS
from wakeline.llm.prefix_tables import SPLIT_PATTERN, PrefixEncoder, index_tokens

TEXT_FRAGMENTS = [
    *"ae's \n\t.=1é😀\xa0\x85\x1c中",
    "the",
    "'ll",
    "ing",
    "  ",
    "a" * 40,
    "=" * 33,
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def tokens():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
    ) as ranks_file:
        return [base64.b64decode(line.split()[0]) for line in ranks_file]


@pytest.fixture(scope="module")
def expected(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder(tokens):
    return PrefixEncoder(**index_tokens(tokens))


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encodings_match_tiktoken_and_batch_tables_match_per_text_tables(
    encoder, expected, texts
):
    assert encoder.encodings(pa.array(texts)).to_pylist() == list(map(expected, texts))
    assert encoder.tables(pa.array(texts)).to_pylist() == [
        encoder.table(text.encode()) for text in texts
    ]


@pytest.mark.parametrize("remembered_pairs", [7, 400_009])
def test_random_token_sequences_match_tiktoken(
    expected, tokens, monkeypatch, remembered_pairs
):
    monkeypatch.setattr(prefix_tables, "_REMEMBERED_PAIRS", remembered_pairs)
    rng = random.Random(1)
    encoder = PrefixEncoder(**index_tokens(tokens))
    texts = [
        b"".join(rng.choices(tokens, k=12))
        .replace(b" ", b"", 8)
        .decode(errors="ignore")
        for _ in range(3_000)
    ]
    assert encoder.encodings(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_each_table_entry_is_last_token_of_its_prefix(encoder, expected):
    word = "Antidisestablishmentarianismus"
    assert encoder.table(word.encode()) == [
        expected(word[: end + 1])[-1] for end in range(len(word))
    ]


@settings(deadline=None, max_examples=500)
@given(head=TEXTS, old=TEXTS, new=TEXTS, tail=TEXTS)
def test_incremental_table_update_matches_full_rebuild(encoder, head, old, new, tail):
    before = (head + old + tail).encode()
    after = (head + new + tail).encode()
    assert encoder.edited_table(encoder.table(before), before, after) == encoder.table(
        after
    )


@pytest.mark.parametrize(
    "old, new, most",
    [
        ("abc" * 2_000, "abc" * 2_000 + "xyz", 3),
        (
            "some words " * 1_000,
            "some words " * 500 + "other words " + "some words " * 499,
            20,
        ),
    ],
    ids=["append", "edit"],
)
def test_recomputes_only_entries_near_edit(encoder, monkeypatch, old, new, most):
    old_table = encoder.table(old.encode())
    expected_table = encoder.table(new.encode())
    original_extend = encoder.extend
    computed_counts = []

    def extend_spy(prefix_table, piece):
        computed_counts.append(len(piece) - len(prefix_table))
        return original_extend(prefix_table, piece)

    monkeypatch.setattr(encoder, "extend", extend_spy)
    assert encoder.edited_table(old_table, old.encode(), new.encode()) == expected_table
    assert sum(computed_counts) <= most


def test_rejects_vocabulary_with_missing_bytes_or_unreachable_tokens(tokens):
    with pytest.raises(ValueError, match="single bytes"):
        index_tokens(tokens[1:])
    with pytest.raises(ValueError, match="token 256"):
        index_tokens([*tokens[:256], b"abc"])


def test_edge_case_rows_round_trip(spark, tokenizer, expected):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (3, "<|endoftext|>"),
        (4, "ab" * 20_000),
    ]
    rows.append((5, "A very long text, with 😀 and\nlines. " * 60_000))
    decoded_df = tokenizer.decode(
        tokenizer.count(
            tokenizer.encode(with_conflicting_columns(create_df(spark, rows)))
        )
    )
    assert collect_sorted_tuples(
        decoded_df, "doc_id", "token_ids", "n_tokens", "decoded"
    ) == [
        (
            doc_id,
            token_ids := expected(text or ""),
            len(token_ids),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


def test_unknown_ids_decode_to_null(spark, tokenizer):
    token_ids_df = create_df(
        spark,
        enumerate([None, [], [64, -1], [50_256], [None], [64, 65]]),
        "n int, token_ids array<int>",
    )
    assert collect_sorted_tuples(
        tokenizer.decode(token_ids_df), "n", "decoded"
    ) == list(enumerate([b"", b"", None, None, None, b"ab"]))


def test_edit_updates_text_and_token_ids(spark, tokenizer, expected):
    docs_df = tokenizer.tabulate(
        documents(spark, ["It isn'", "one  ", None, "two words and more"])
    )
    edited_df = tokenizer.edit(
        docs_df, F.concat(F.replace("text", F.lit("words"), F.lit("é")), F.lit("t"))
    )
    expected_texts = ["It isn't", "one  t", None, "two é and moret"]
    assert collect_sorted_tuples(edited_df, "doc_id", "text", "token_ids") == [
        (doc_id, text, expected(text or ""))
        for doc_id, text in enumerate(expected_texts)
    ]
