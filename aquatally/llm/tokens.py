"""Load public vocabularies and tokenize documents into chunks of token ids."""

import base64
import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from aquatally.llm import arrays

_SLICE_BYTES = 1 << 20
_ENCODE_BYTES = 1 << 15
_REMEMBERED_BYTES = 3 << 20


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


def read_vocabulary(rank_file: str) -> list[bytes]:
    """Read the tokens from a vocabulary file with one base64-encoded token and its rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(rank_file).read_bytes().splitlines()
        if line
    ]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into the fewest chunks of at most ``capacity`` tokens.

    Returns doc_id, piece (zero-based chunk index), start (token offset in the document), length and ids
    (little-endian uint32). Only a document's first chunk may be shorter than ``capacity``. A null or empty text yields
    one chunk containing only ``end_id``. Rows with null or duplicate ids are also processed; other columns are ignored.

    The tokenizer file is read once on the driver and shipped with the job, so executors do not need a local copy.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    token_sizes = _token_sizes(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading, since Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = (
            _Encoder(tokenizer_json)
            if token_sizes is None
            else _CachedWordEncoder(tokenizer_json, token_sizes)
        )
        arrays.release_memory()
        for batch in batches:
            for rows in arrays.slice_by_bytes(batch["text"], _SLICE_BYTES):
                ids, counts = encoder.encode(batch["text"][rows])
                yield _pieces(
                    batch["doc_id"][rows],
                    np.insert(ids, np.cumsum(counts), end_id),
                    counts + 1,
                    capacity,
                )
        del encoder
        arrays.release_memory()

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-counts // capacity)
    doc_idx = arrays.segment_ids(n_chunks)
    chunk_idx = arrays.concat_ranges(0, n_chunks)
    ends = counts[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": arrays.from_byte_buffer(
                ids.astype("<u4"), 4 * arrays.sizes_to_offsets(lengths)
            ).cast(pa.binary()),
        }
    )


def _token_sizes(config: dict) -> np.ndarray | None:
    """Return byte lengths by token id for a plain byte-level tokenizer (no token spans two words), otherwise None."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or not {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }.items()
        <= pre_tokenizer.items()
        or any(
            config["model"].get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        return None
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


class _Encoder:
    """Encodes whole texts."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and the token count per text."""
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            for rows in arrays.slice_by_bytes(texts, _ENCODE_BYTES)
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.array(
            [len(text_ids) for text_ids in ids], np.int64
        )


class _CachedWordEncoder(_Encoder):
    """Produces the same ids as ``_Encoder`` several times faster by caching the token ids of recently seen words.

    Texts are split before each space that follows a non-whitespace character, as a byte-level tokenizer also does.
    """

    def __init__(self, tokenizer_json: str, token_sizes: np.ndarray) -> None:
        super().__init__(tokenizer_json)
        self._token_sizes = token_sizes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = arrays.to_byte_buffer(texts)
        is_boundary = _word_ends(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, arrays.from_byte_buffer(data, boundaries)]
        ).dictionary_encode()
        self._learn(dict_encoded.dictionary[n_cached:])
        word_idx = dict_encoded.indices.to_numpy()[n_cached:]
        ids = self._ids[
            arrays.concat_ranges(
                arrays.sizes_to_offsets(self._counts)[word_idx], self._counts[word_idx]
            )
        ]
        return ids, np.diff(
            arrays.sizes_to_offsets(self._counts[word_idx])[
                np.searchsorted(boundaries, text_offsets)
            ]
        )

    def _forget(self) -> None:
        self._words, self._ids, self._counts = (
            pa.array([], pa.large_binary()),
            np.empty(0, np.uint32),
            np.empty(0, int),
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words, concatenating them where safe and splitting the ids by token byte length."""
        data, offsets = arrays.to_byte_buffer(words)
        is_boundary = ~_word_ends(data)[offsets] | arrays.changes(offsets // 2048)
        ids, _ = super().encode(
            pc.cast(
                arrays.from_byte_buffer(data, offsets[is_boundary]), pa.large_string()
            )
        )
        counts = np.diff(
            np.searchsorted(arrays.sizes_to_offsets(self._token_sizes[ids]), offsets)
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._counts = np.concatenate((self._ids, ids)), np.concatenate(
            (self._counts, counts)
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a space follows a character that cannot be whitespace."""
    padded = np.concatenate((np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)))
    # Non-ASCII whitespace is either two bytes starting with C2, or three starting with E1, E2 or E3.
    may_be_whitespace = (
        (padded[2:-1] <= 0x20)
        | (padded[1:-2] == 0xC2)
        | (padded[:-3] - np.uint8(0xE1) <= 2)
    )
    return (padded[3:] == 0x20) & ~may_be_whitespace
