"""Tokenize texts with a tokenizer file, caching token ids so each distinct word is encoded once."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache, partial
from importlib import metadata
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nightrate.llm.runtime import to_byte_buffer, from_byte_buffer

type Encode = Callable[[list[str]], list[list[int]]]

TOKEN_IDS_TYPE = pa.list_(pa.int32())
_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_ENCODE_BATCH_SIZE = 4096
# Cannot occur inside a word, because `split_words` splits between these two characters.
_WORD_SEPARATOR = "\0\n"
_WORDS_PER_TEXT = 64
_INNER_BOUNDARY_PATTERN = r"[\s\0]|[a-z][!-@]"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name


@dataclass(frozen=True)
class TokenizerFile:
    """An in-memory `.json` or `.model` tokenizer file, so executors don't need a local copy."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Read a tokenizer file from the driver's local filesystem."""
        path = Path(path)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
        return cls(_LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A hash of the file content and the tokenizer library version."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, without adding special tokens, truncating or padding."""
        return _get_encoder(self)(texts)


class WordCache:
    """Encodes texts word by word, caching up to `max_bytes` of words and their token ids.

    The result matches encoding the whole text, provided the tokenizer never uses context across
    the boundaries found by `split_words`.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = 16 * 1024 * 1024,
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = split_words(texts)
        n_cached = len(self._words)
        # Cached words come first and are distinct, so their dictionary indices don't change.
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_indices = dict_array.indices[n_cached:]
        new_ids = self._encode(dict_array.dictionary[n_cached:])
        self._words, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        ids_per_word = self._ids.take(word_indices)
        self._keep_most_used(word_indices.to_numpy())
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )

    def _keep_most_used(self, word_indices: np.ndarray) -> None:
        counts = np.bincount(word_indices, minlength=len(self._words))
        counts[: len(self._uses)] += self._uses
        while len(counts) and self._words.nbytes + self._ids.nbytes > self._max_bytes:
            top_indices = np.argsort(-counts, kind="stable")[: len(counts) // 2]
            self._words, self._ids, counts = (
                self._words.take(top_indices),
                self._ids.take(top_indices),
                counts[top_indices],
            )
        self._uses = counts


def encode_each(encode: Encode, texts: pa.Array) -> pa.ListArray:
    """Encode texts in batches to limit the memory used by the tokenizer's output."""
    starts = range(0, len(texts), _ENCODE_BATCH_SIZE)
    batches = (
        encode(texts[start : start + _ENCODE_BATCH_SIZE].to_pylist())
        for start in starts
    )
    return pa.chunked_array(
        [pa.array(ids, TOKEN_IDS_TYPE) for ids in batches], TOKEN_IDS_TYPE
    ).combine_chunks()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the byte-level pre-token boundaries detectable with a two-byte lookbehind.

    Splits occur before a space or newline that doesn't follow whitespace, and between a lowercase
    ASCII letter and a digit or common punctuation mark. Returns a flat array of all words and the
    offsets at which each text's words begin.
    """
    data, offsets = to_byte_buffer(texts)
    space_indices = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_pairs = data.take(space_indices - 2, mode="clip"), data.take(
        space_indices - 1, mode="clip"
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[~_whitespace_suffix_table()[prev_pairs]]] = True
    symbol_indices = np.flatnonzero((data >= ord("!")) & (data <= ord("@")))
    prev_bytes = data.take(symbol_indices - 1, mode="clip")
    is_boundary[symbol_indices[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]] = (
        True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


@lru_cache(maxsize=1)
def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1))):
        *leading, last = char.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table


@lru_cache(maxsize=2)
def _get_encoder(file: TokenizerFile) -> Callable[[pa.Array], pa.ListArray]:
    """Load a tokenizer once per Python worker."""
    if file.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=file.content)
        return lambda texts: encode_each(
            lambda batch: processor.encode(batch, num_threads=1), texts
        )

    # Spark allocates one core to this worker, so disable tokenizer parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(batch: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    if _respects_word_boundaries(json.loads(file.content)):
        tokenizer.add_special_tokens([_WORD_SEPARATOR])
        return WordCache(
            partial(_encode_joined, encode, tokenizer.token_to_id(_WORD_SEPARATOR))
        )
    return partial(encode_each, encode)


def _encode_joined(encode: Encode, end_id: int, words: pa.Array) -> pa.ListArray:
    """Encode words in groups joined by a separator token to reduce per-text overhead."""
    texts = [
        _WORD_SEPARATOR.join((*group, ""))
        for group in batched(words.to_pylist(), _WORDS_PER_TEXT)
    ]
    encoded = chain.from_iterable(
        encode(list(batch)) for batch in batched(texts, _WORDS_PER_TEXT)
    )
    ids = np.fromiter(chain.from_iterable(encoded), np.int32)
    ends = np.flatnonzero(ids == end_id)
    return pa.ListArray.from_arrays(
        np.append(0, ends - np.arange(len(ends))), ids[ids != end_id]
    )


def _respects_word_boundaries(config: dict) -> bool:
    """Check for a plain byte-level tokenizer, whose output is unaffected by `split_words`."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or re.search(_INNER_BOUNDARY_PATTERN, token["content"])
            for token in config.get("added_tokens", [])
        )
    )
