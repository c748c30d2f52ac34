"""Encoding and token counts against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken

from estatelens.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoder, decode_ids, encode_texts, read_ranks
from estatelens.llm.token_counts import count_tokens, text_counter


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def odd_strings(count):
    draw = random.Random(3)
    signs = list("aab eE's  \n\t.,!-+09éßñ漢😀▁\x1c\x85\xa0　\x00'lr<s>")
    return ["".join(draw.choice(signs) for _ in range(draw.randint(0, 60))) for _ in range(count)]


def test_ids_equal_the_library(ranks, reference):
    texts = [*odd_strings(5000), "", "   ", "a" * 3000, "x  y   z ", "漢字" * 500]
    found = [np.frombuffer(x, "<u4").tolist() for x in BytePairEncoder(ranks).encode(texts)]
    assert found == [reference.encode_ordinary(x) for x in texts]


def test_round_trip(texts, documents, no_documents, ranks, reference):
    found = decode_ids(encode_texts(documents, ranks), ranks).collect()
    assert {x.doc_id: bytes(x.decoded) for x in found} == {k: (v or "").encode() for k, v in texts.items()}
    assert {x.doc_id: len(x.token_ids) // 4 for x in found} == {k: len(reference.encode_ordinary(v or "")) for k, v in texts.items()}
    assert encode_texts(no_documents, ranks).count() == 0


def test_counts_equal_the_library(model):
    count, library = text_counter(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in [*odd_strings(5000), "", " ", "a ", " a", "a   b", "<s> x </s>"]:
        assert count(text.replace("▁", " ")) == len(library.encode(text)), repr(text)


def test_counts_are_stored_once(spark, texts, documents, no_documents, model, scratch_dir):
    folder = f"{scratch_dir}/counts"
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = {k: (len((v or "").encode()), len(library.encode(v or ""))) for k, v in texts.items()}
    for _ in range(2):
        found = count_tokens(spark, documents, model, folder).collect()
        assert {x.doc_id: (x.n_bytes, x.n_tokens) for x in found} == expected
    assert spark.read.parquet(folder).count() == len({x or "" for x in texts.values()})
    assert count_tokens(spark, no_documents, model, folder).count() == 0
