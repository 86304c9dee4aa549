"""Tests comparing shared-chunk BPE encoding with the tokenizers library on unchunked texts."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, prose
from tillhouse.llm.bpe import (
    CachedTokenizer,
    split_into_chunks,
    decode_documents,
    encode_documents,
    merge_encoded_chunks,
)
from tillhouse.llm.corpus import read_table
from tillhouse.llm.queries import token_digests
from tillhouse.sources.frames import create_local_dataframe

TEXT_FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0's1.!Σİ😀\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|>",
    "the",
    "ing",
]
TEXT_FRAGMENTS += [" word", " Straße", " ώρα", " мир", ",", "###"]
edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=80).map("".join)


def get_vocabulary_path(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return get_vocabulary_path(request.param)


@pytest.fixture(scope="module")
def codec(path):
    return CachedTokenizer(Path(path).read_text(encoding="utf-8"))


def round_trip(tokenizer, text):
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return token_ids, tokenizer.decode(token_ids, skip_special_tokens=False)


@given(edge_case_texts | st.text(), st.sets(st.integers(1, 200)))
@settings(database=None, deadline=None, max_examples=400)
def test_merged_chunks_match_full_encoding_for_any_split(codec, text, split_offsets):
    chunks = list(
        filter(
            None, (text[a:b] for a, b in pairwise([0, *sorted(split_offsets), None]))
        )
    )
    packed = merge_encoded_chunks(chunks, codec.encode_all(chunks), codec.encode)
    assert np.frombuffer(packed, "<u4").tolist() == round_trip(codec.tokenizer, text)[0]


@pytest.mark.parametrize("around", [" a{}.", " {}!?", "a {}b", "a{} 's"])
def test_per_word_encoding_matches_reference_across_code_points(codec, around):
    texts = [around.format(chr(code_point)) for code_point in range(0x3100)]
    actual = [
        np.frombuffer(packed, "<u4").tolist() for packed in codec.encode_all(texts)
    ]
    expected = codec.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [
        text
        for text, ids, encoding in zip(texts, actual, expected)
        if ids != encoding.ids
    ] == []


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = prose(Random(0), 3000)
    chunks = split_into_chunks(passage, 256)
    shifted_chunks = split_into_chunks(f"As they said: {passage} Indeed.", 256)
    assert "".join(chunks) == passage and len(chunks) > 30
    assert set(chunks[2:-1]) <= set(shifted_chunks)


def test_overlapping_and_edge_case_texts_match_reference_tokenizer(
    any_spark, path, codec
):
    passage = prose(Random(0), 400)
    overlapping_texts = [
        f"{prose(Random(n), n)} {passage} {prose(Random(-n), 9)}" for n in range(1, 40)
    ]
    texts = [
        *overlapping_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(Random(99), 100_000),
        "x" * 50_000,
    ]
    doc_ids = [*range(len(texts)), 0, 1, None]
    texts += [overlapping_texts[0], "another text", passage]
    encoded_df = encode_documents(
        make_documents_df(any_spark, texts, doc_ids), path, decoded=True, chunk_chars=64
    )
    rows = encoded_df.collect()
    expected = [
        (doc_id, *round_trip(codec.tokenizer, text))
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert_same_rows(
        [(row.doc_id, row.token_ids, row.decoded) for row in rows], expected
    )
    overlapping_rows = (
        row for row in rows if row.doc_id in range(2, len(overlapping_texts))
    )
    assert all(row.n_shared_chunks > 0.6 * row.n_chunks for row in overlapping_rows)


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_or_null_doc_ids_do_not_affect_chunk_sharing(spark_at_scale, doc_id):
    texts = [
        f"{prose(Random(n % 5), 200)} {prose(Random(100 + n), 30)}" for n in range(20)
    ]

    def encode_with_ids(doc_ids):
        docs = make_documents_df(spark_at_scale, texts, doc_ids)
        return encode_documents(docs, chunk_chars=64).drop("doc_id").collect()

    assert_same_rows(
        encode_with_ids([doc_id] * len(texts)), encode_with_ids(range(len(texts)))
    )


def test_decodes_stored_token_ids_and_skips_invalid_ids(spark, path, codec):
    token_ids, text = round_trip(codec.tokenizer, "Héllo, wörld <|endoftext|>")
    rows = [(1, token_ids), (2, [None, -1, *token_ids, 10**6]), (3, []), (4, None)]
    encoded_df = create_local_dataframe(
        spark, rows, "doc_id bigint, token_ids array<int>"
    ).coalesce(1)
    assert collect_sorted_rows(decode_documents(encoded_df, path)) == [
        (1, text),
        (2, text),
        (3, ""),
        (4, None),
    ]


def test_sample_corpus_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    ):
        token_ids, decoded = round_trip(tokenizer, text)
        payloads = np.array(token_ids, "<u4").tobytes(), decoded.encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert [
        row[:4] for row in collect_sorted_rows(token_digests(spark, small_dir))
    ] == expected


def test_empty_input_returns_no_tokens(spark):
    assert encode_documents(make_documents_df(spark, [])).collect() == []


def test_rejects_tokenizer_with_context_dependent_word_encoding():
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("_")
    with pytest.raises(ValueError, match="white space"):
        CachedTokenizer(tokenizer.to_str())
