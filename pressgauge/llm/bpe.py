"""Encode text to token ids and decode it, matching the output of the ``tokenizers`` library.

Encoding uses that library only for normalisation and pre-tokenization, so character classes follow its Unicode
tables. Words are encoded by :class:`MergeTable`. There is no shuffle, and each task encodes a distinct word once.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, transform
from tokenizers import Tokenizer

from pressgauge.llm.bpe_merges import BYTE_TO_CHAR, MergeTable
from pressgauge.llm.tasks import (
    iter_blocks,
    get_bytes_and_offsets,
    map_texts,
    lengths_to_offsets,
)
from pressgauge.session import distribute_package

_MEMO_BYTES = 32 << 20
_IDS_PER_STEP = 1 << 20
_ASCII_SPACES = " \t\n\v\f\r"
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CHARS_TO_BYTES = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHAR)}

# Latin-1 letters followed by this punctuation are split and lowercased identically in every Unicode version.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_PUNCTUATION = '.,;:!?)"#$%&*'


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Codec:
    """Column functions for the byte-level BPE tokenizer in a JSON file, which executors get by broadcast.

    No special token is added, though one that is spelled out in a text is recognised, and the file's truncation and
    padding are ignored. A null text or list is empty, and texts and words of any length are encoded whole. Each row
    is treated alone, so ids, repeated rows, other columns and empty tables need no care.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            codec = ArrowCodec(file.read())
        distribute_package(spark)
        self._coder = spark.sparkContext.broadcast(codec)

    def encode(self, text: Column) -> Column:
        """Encode a text as an array of integer token ids."""
        return self.map_ids(text, lambda ids: ids, "array<int>")

    def encode_each(self, texts: Column) -> Column:
        """Encode each text in an array, returning an array of token id arrays."""
        codec = self._coder

        def encode_block(block: pa.ListArray) -> pa.ListArray:
            flat_texts = block.flatten().cast(pa.large_string()).fill_null("")
            ids = (
                codec.value.encode(flat_texts)
                if len(flat_texts)
                else pa.array([], pa.list_(pa.int32()))
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(block.value_lengths().fill_null(0)).astype(np.int32),
                ids,
            )

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                byte_offsets = lengths_to_offsets(
                    pc.binary_length(batch.flatten()).fill_null(0)
                )
                row_offsets = byte_offsets[
                    lengths_to_offsets(batch.value_lengths().fill_null(0))
                ]
                yield from map(
                    encode_block, iter_blocks(batch, row_offsets, _IDS_PER_STEP)
                )

        return arrow_udf(encode_batches, "array<array<int>>")(
            transform(texts, lambda text: make_valid_utf8(text))
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text, including special tokens. Null and unknown ids are skipped."""
        codec = self._coder

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from map(
                    codec.value.decode,
                    iter_blocks(batch, batch.offsets.to_numpy(), _IDS_PER_STEP),
                )

        return arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the token ``ids`` and the ``decoded`` text, which shows what is lost in normalisation."""
        codec = self._coder

        def add_decoded_text(ids: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [ids, codec.value.decode(ids)], ["ids", "decoded"]
            )

        return self.map_ids(text, add_decoded_text, "ids array<int>, decoded string")

    def count_between(self, text: Column, separator: str) -> Column:
        """Split a text on the ``separator`` regex and count the tokens in all segments, excluding the separators."""
        codec = self._coder

        def count_tokens(texts: pa.Array) -> pa.Array:
            segments = pc.split_pattern_regex(texts, separator)
            token_offsets = lengths_to_offsets(
                codec.value.encode(segments.flatten()).value_lengths()
            )
            return pa.array(
                np.diff(token_offsets[lengths_to_offsets(segments.value_lengths())])
            )

        return map_texts(text, count_tokens, "long")

    def map_ids(
        self, text: Column, func: Callable[[pa.ListArray], pa.Array], return_type: str
    ) -> Column:
        """Encode each block of texts and apply ``func`` to its token ids within the same UDF."""
        codec = self._coder
        return map_texts(
            text, lambda texts: func(codec.value.encode(texts)), return_type
        )


class ArrowCodec:
    """Encodes and decodes Arrow arrays. It is serialised with the tokenizer JSON and builds lookup tables lazily."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported += [
            token["normalized"] and config["normalizer"] for token in added_tokens
        ]
        if (
            model.get("type", "BPE") != "BPE"
            or "ByteLevel" not in str(config["pre_tokenizer"])
            or any(unsupported)
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self._added = {token["content"]: token["id"] for token in added_tokens}
        added_regex = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({added_regex or '(?!)'})")
        fast_path_unsafe = re.compile(
            f"[{_ASCII_SPACES}]|^[{_PLAIN_LETTERS}{_PLAIN_PUNCTUATION}]*$"
        )
        self._drops_spaces = _drops_spaces(config) and not any(
            map(fast_path_unsafe.search, self._added)
        )
        self._lower_case = "Lowercase" in str(config["normalizer"])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        if self._drops_spaces:
            ids = _concat_token_ids(
                pc.ascii_split_whitespace(texts), self._encode_chunks
            )
        else:
            ids = self._encode_any(texts)
        return ids.cast(pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. If the tokenizer has no decoder, tokens are joined with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        valid_offsets = lengths_to_offsets(
            flat_tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        row_offsets = valid_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        tokens = pa.LargeListArray.from_arrays(row_offsets, flat_tokens.drop_null())
        if self._library.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self._library.decoder.decode(row) for row in tokens.to_pylist()],
            pa.string(),
        )

    @cached_property
    def merges(self) -> MergeTable:
        """The tokenizer's BPE model."""
        return MergeTable(json.loads(self._definition)["model"])

    @cached_property
    def _library(self) -> Tokenizer:
        """The tokenizer with an empty model, used for normalisation, pre-tokenization and decoding."""
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        return Tokenizer.from_str(json.dumps(json.loads(self._definition) | overrides))

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens = {
            id_: token
            for token, id_ in (
                json.loads(self._definition)["model"]["vocab"] | self._added
            ).items()
        }
        return pa.array(
            [tokens.get(id_) for id_ in range(max(tokens) + 1)], pa.string()
        )

    @cached_property
    def _chunk_memo(self) -> "_Memo":
        return _Memo(self._encode_any)

    @cached_property
    def _word_memo(self) -> "_Memo":
        added_entries = {
            _added_token_key(token): [id_] for token, id_ in self._added.items()
        }
        return _Memo(self.merges.encode, {b"": []} | added_entries)

    def _encode_chunks(self, chunks: pa.Array) -> pa.LargeListArray:
        """Encode whitespace-free chunks. Most are plain words, which a fast path splits from trailing punctuation."""
        dict_array = chunks.dictionary_encode()
        trimmed = pc.ascii_rtrim(dict_array.dictionary, _PLAIN_PUNCTUATION)
        is_plain = pc.match_substring_regex(trimmed, f"^[{_PLAIN_LETTERS}]*$").to_numpy(
            zero_copy_only=False
        )
        plain_chunks = dict_array.dictionary.filter(is_plain)
        data, offsets = get_bytes_and_offsets(
            pc.utf8_lower(plain_chunks) if self._lower_case else plain_chunks
        )
        splits = offsets.repeat(2)[:-1]
        splits[1::2] += pc.binary_length(trimmed).to_numpy()[is_plain]
        parts = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        plain_ids = _concat_token_ids(
            pa.LargeListArray.from_arrays(np.arange(0, len(splits), 2), parts),
            self._word_memo,
        )
        ids = pa.concat_arrays(
            [plain_ids, self._chunk_memo(dict_array.dictionary.filter(~is_plain))]
        )
        take_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_chunks) + np.cumsum(~is_plain)
            )
            - 1
        )
        return ids.take(take_indices[dict_array.indices.to_numpy()])

    def _encode_any(self, texts: pa.Array) -> pa.LargeListArray:
        normalize = (
            self._library.normalizer.normalize_str if self._library.normalizer else str
        )
        split = self._library.pre_tokenizer.pre_tokenize_str
        words, offsets = [], [0]
        for text in texts.cast(pa.large_string()).to_pylist():
            for index, part in enumerate(self._added_pattern.split(text)):
                if index % 2:
                    words.append(_added_token_key(part))
                else:
                    words += [
                        word.translate(_CHARS_TO_BYTES).encode("latin-1")
                        for word, _ in split(normalize(part))
                    ]
            offsets.append(len(words))
        return _concat_token_ids(
            pa.LargeListArray.from_arrays(offsets, pa.array(words, pa.large_binary())),
            self._word_memo,
        )


def _added_token_key(token: str) -> bytes:
    """Return the cache key for an added token. UTF-8 never uses the byte 0xFF, so it cannot collide with a word."""
    return b"\xff" + token.encode()


def _drops_spaces(config: dict) -> bool:
    """Return whether the tokenizer is known to discard whitespace and encode the chunks between it independently."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"]
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    safe_steps = [{"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace]
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    }
    steps = normalizer.get("normalizers", [normalizer])
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0] == word_split and all(
        s in safe_steps for s in steps
    )


def _concat_token_ids(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.LargeListArray]
) -> pa.LargeListArray:
    """Encode the strings in each list and concatenate their token ids."""
    ids = encode(parts.values)
    return pa.LargeListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


class _Memo:
    """Caches token ids by string, resetting to the pinned entries when it exceeds its memory limit."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.LargeListArray],
        pinned: dict[bytes, list[int]] | None = None,
    ):
        self._encode, self._fixed = encode, pinned or {}
        self._forget()

    def _forget(self) -> None:
        self._strings = pa.array(self._fixed.keys(), pa.large_binary())
        self._ids = pa.array(self._fixed.values(), pa.large_list(pa.int32()))

    def __call__(self, strings: pa.Array) -> pa.LargeListArray:
        if self._strings.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        dict_array = strings.cast(pa.large_binary()).dictionary_encode()
        # Hashing the block's few distinct strings and probing with the many cached ones is cheaper than the reverse.
        dict_indices = (
            pc.index_in(self._strings, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._encode(misses)])
        self._strings, self._ids = pa.concat_arrays([self._strings, misses]), ids
        return ids.take(cache_indices).take(dict_array.indices)
