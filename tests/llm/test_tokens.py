"""Tests for cached tokenization and token counts against the underlying tokenizer libraries."""

from __future__ import annotations

import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapledger.llm.token_counts import count_tokens
from snapledger.llm.tokenizing import EncodingCache, TokenizerFile, LoadedTokenizer
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_overlapping_corpus
from tests.support import bag, get_executed_plan

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"aZ7.,'! \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301\u030cJΣİß漢\U0001f600",
    *(
        "  ",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "...",
    ),
]


@cache
def library_encoder(name: str):
    content = TokenizerFile.read(name).content
    if name.endswith(".model"):
        return SentencePieceProcessor(model_proto=content).encode
    tokenizer = Tokenizer.from_buffer(content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def tiny_cache(name: str) -> EncodingCache:
    return EncodingCache(LoadedTokenizer(TokenizerFile.read(name)), capacity=16)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=6,
    )
)
def test_cached_pretoken_ids_match_full_text_encoding(name, texts):
    ids, offsets = tiny_cache(name).encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(library_encoder(name), texts))


def test_pretokenizes_only_for_known_tokenizer_configs():
    known_tokenizer = TokenizerFile.read(TOKENIZERS[0])
    texts = pa.array(["two words"])
    spec = json.loads(known_tokenizer.content)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    assert len(LoadedTokenizer(known_tokenizer).pretokens(texts)) == 2
    assert (
        len(
            LoadedTokenizer(TokenizerFile(json.dumps(spec).encode(), False)).pretokens(
                texts
            )
        )
        == 1
    )


@pytest.mark.parametrize("name", [TOKENIZERS[0], TOKENIZERS[2]])
def test_counts_are_exact_in_both_tiers_without_shuffle(spark, name):
    rows = [
        *generate_overlapping_corpus(1, 200, 500, 60),
        (9100, "".join(FRAGMENTS) * 20),
        *EDGE_CASE_DOCUMENTS,
    ]
    counts_df = count_tokens(documents(spark, rows), name, table_size=50)
    expected = [
        (doc_id, "own", len(library_encoder(name)(text or ""))) for doc_id, text in rows
    ]
    assert bag(counts_df.select("doc_id", "found", "n_tokens")) == bag(expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), TOKENIZERS[0]).collect() == []
