"""Byte-pair encoding and decoding from a `tokenizer.json` file.

Merges are applied to a doubly linked list of symbols using a priority queue ordered by rank, so a
pre-token of n symbols takes O(n log n) in the worst case. Only normalization and pre-tokenization
are delegated to the tokenizers library, because they depend on its Unicode tables.
"""

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from policylens.llm.corpus import doc_id, clean_text
from policylens.llm.tasks import map_text_chunks, cache_per_worker
from policylens.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    token_ids_type,
    serialize_token_ids,
    load_tokenizer,
    make_pre_tokenizer,
    read_tokenizer_json,
    make_text_encoder,
)

_REMOVED_TOKEN = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Encode each row, returning `doc_id`, `n_tokens`, `token_ids` and, if `decode`, `decoded`.

    The ids match the tokenizers library's output without added special tokens, truncation or
    padding. They are returned as an array or, if `packed`, as little-endian uint32 bytes.

    Null or empty text produces no tokens. Each row is encoded independently and in full,
    regardless of its doc_id. Other columns are ignored.
    """
    definition = _load_validated_definition(tokenizer_path)
    get_codec = cache_per_worker(docs.sparkSession, lambda: BytePairCodec(definition))

    def encode_texts(texts: list[str]) -> list[tuple]:
        codec = get_codec()
        return [
            (
                len(ids),
                serialize_token_ids(ids, packed),
                codec.decode(ids) if decode else None,
            )
            for ids in codec.encode(texts)
        ]

    schema = f"n_tokens long, token_ids {token_ids_type(packed)}, decoded string"
    encoded = docs.select(
        doc_id(), map_text_chunks(encode_texts, schema, clean_text()).alias("encoded")
    )
    encoded = encoded.select("doc_id", "encoded.*")
    return encoded if decode else encoded.drop("decoded")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `token_ids` (array or packed binary), returning `doc_id` and `text`.

    Special tokens are kept in the output. Null and unknown ids are skipped, and a null `token_ids`
    decodes to an empty string.
    """
    definition = _load_validated_definition(tokenizer_path)
    get_codec = cache_per_worker(
        encoded.sparkSession, lambda: BytePairCodec(definition)
    )

    def decode_row(ids: pa.Scalar) -> str:
        if not ids.is_valid:
            return ""
        if isinstance(ids, pa.ListScalar):
            return get_codec().decode(ids.values.drop_null().to_numpy())
        return get_codec().decode(np.frombuffer(ids.as_py(), TOKEN_ID_DTYPE))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(decode_row, batch), pa.string())

    return encoded.select(
        doc_id(), arrow_udf(decode_batches, "string")("token_ids").alias("text")
    )


class BytePairCodec:
    """BPE encoder and decoder for a single vocabulary."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        spec = json.loads(definition)
        model = spec["model"]
        self._ids = vocab = model["vocab"]
        self._unknown = vocab.get(model.get("unk_token"))
        self._word_end = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocab[left + right] for left, right in merges]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._split_at_added = re.compile(
            f"({'|'.join(added_patterns) or '(?!)'})"
        ).split
        self._pieces = make_pre_tokenizer(tokenizer)
        self.encode = make_text_encoder(
            tokenizer, self._encode_word, self._encode_piece
        )

        # If the file defines no decoder, tokens are output verbatim and joined with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        byte_decoder = _build_byte_decoder() if spec["decoder"] else {}
        full_vocab = vocab | self._added
        self._spellings = np.full(max(full_vocab.values()) + 2, None, object)
        for token, token_id in full_vocab.items():
            token_bytes = list(map(byte_decoder.get, token))
            self._spellings[token_id] = (
                token.encode() if None in token_bytes else bytes(token_bytes)
            )

    def decode(self, ids: np.ndarray) -> str:
        token_bytes = self._spellings.take(ids[ids >= 0], mode="clip").tolist()
        return self._separator.join(filter(None, token_bytes)).decode(errors="replace")

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for part in filter(None, self._split_at_added(word)):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for pre_token in filter(None, self._pieces(part)):
                ids += self._encode_piece(pre_token)
        return ids

    def _encode_piece(self, pre_token: str) -> list[int]:
        chars = [*pre_token[:-1], pre_token[-1] + self._word_end]
        symbols = map(self._ids.get, chars, repeat(self._unknown))
        return self._merge([symbol for symbol in symbols if symbol is not None])

    def _merge(self, symbols: list[int]) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merges apply.

        The heap uses lazy deletion: an entry stays after one of its symbols has been merged, and
        is skipped when popped because the pair at its position no longer has that rank.
        """
        get_rank = self._ranks.get
        symbols = [_REMOVED_TOKEN, *symbols, _REMOVED_TOKEN]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols)))
        ranks = map(get_rank, zip(symbols, symbols[1:]))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_rank((symbols[pos], symbols[second_pos])) != rank:
                continue
            merged = symbols[pos] = self._merged[rank]
            symbols[second_pos] = _REMOVED_TOKEN
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((symbols[left], merged))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((merged, symbols[right]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _REMOVED_TOKEN]


def _build_byte_decoder() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable non-space bytes map to themselves."""
    printable = {chr(byte): byte for byte in range(33, 256) if chr(byte).isprintable()}
    non_printable = (byte for byte in range(256) if chr(byte) not in printable)
    return printable | {
        chr(256 + offset): byte for offset, byte in enumerate(non_printable)
    }


def _load_validated_definition(path: str) -> str:
    """Read the tokenizer JSON, raising ValueError for features that would be encoded incorrectly."""
    definition = read_tokenizer_json(path)
    spec = json.loads(definition)
    unsupported = [
        option for option in _UNSUPPORTED_OPTIONS if spec["model"].get(option)
    ]
    if spec["model"].get("type") != "BPE":
        unsupported.append("a model other than BPE")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the {spec['decoder']['type']} decoder")
    token_flags = ["lstrip", "rstrip", "single_word"] + ["normalized"] * bool(
        spec["normalizer"]
    )
    unsupported += [
        flag
        for flag in token_flags
        if any(token[flag] for token in spec["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"{path} uses what this encoder lacks: {', '.join(unsupported)}"
        )
    return definition
