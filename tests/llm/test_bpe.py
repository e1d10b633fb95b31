import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from pressgauge.llm import bpe
from pressgauge.llm.bpe import ArrowCodec, Codec, tokenizer_file
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, make_prose

EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "</w>",
        "'s",
        "'LL",
        "'",
        "...",
        "2024",
        "²",
        "aaaa",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        " ",
        "​",
        "́",
        "̸",
        "=",
        "Σ",
        "İ",
        "ß",
        "ᄀ",
        "ᅡ",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_file(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def coder(path):
    return ArrowCodec(Path(path).read_text(encoding="utf-8"))


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_reference(codec, tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.large_string()))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        reference_round_trip(tokenizer, text) for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(coder, library, texts):
    assert_matches_reference(coder, library, texts)


def test_verification_flags_exactly_the_incorrect_proposals(coder, library):
    rng = random.Random(0)
    alphabets = ["a", "ab", "eht", "!.-", "abcdefghijklmnopqrstuvwxyz"]
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 80)))
        for alphabet in alphabets * 1000
    ]
    symbols, bounds = coder.merges.symbols(pa.array(words))
    tokens, word_indices = coder.merges.propose(symbols, bounds)
    expected_ids = [
        [token.id for token in library.model.tokenize(word)] for word in words
    ]
    mismatches = [
        index
        for index, ids in enumerate(expected_ids)
        if tokens[word_indices == index].tolist() != ids
    ]
    assert 0 < len(mismatches) < len(words)
    assert coder.merges.failing_words(tokens, word_indices).tolist() == mismatches
    assert coder.merges.encode(pa.array(words)).to_pylist() == expected_ids


def test_latin_characters_next_to_letters_and_punctuation_match_reference(
    coder, library
):
    assert_matches_reference(
        coder,
        library,
        [f"{chr(code)} A{chr(code)}b?! b.{chr(code)}" for code in range(0x250)],
    )


def test_word_cache_eviction_does_not_change_output(coder, library, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 4000)
    for seed in range(10):
        assert_matches_reference(coder, library, [make_prose(seed) + "<|endoftext|>"])


def test_spark_codec_handles_edge_case_and_long_texts(spark, path, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "abc" * 20_000),
        (2, make_prose(2, 20_000)),
        (3, "".join(EDGE_CASE_FRAGMENTS)),
    ]
    codec = Codec(spark, path)
    docs_df = make_documents_df(spark, rows).withColumn("ids", lit("mine")).coalesce(1)
    expected = [(doc_id, *reference_round_trip(library, text)) for doc_id, text in rows]
    assert_same_rows(
        docs_df.withColumn("coded", codec.round_trip(col("text"))).select(
            "doc_id", "coded.*"
        ),
        expected,
    )
    encoded_df = docs_df.select("doc_id", codec.encode(col("text")).alias("ids"))
    assert_same_rows(encoded_df.select("*", codec.decode(col("ids"))), expected)
    assert docs_df.limit(0).select(codec.round_trip(col("text"))).collect() == []


def test_decode_skips_null_and_unknown_ids(coder, library):
    ids = pa.array([None, [], [600, None, -1, 10**6, 700]], pa.list_(pa.int32()))
    assert coder.decode(ids).to_pylist() == ["", "", library.decode([600, 700])]


def test_rejects_unsupported_tokenizer(path):
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="byte-level BPE"):
        ArrowCodec(json.dumps(config))
