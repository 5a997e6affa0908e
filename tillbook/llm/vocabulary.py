"""Byte-level BPE vocabularies, and encoding single words with them.

Files are read where the job is started and travel with it, so executors need no copy.
"""

import base64
import json
import os
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tillbook.llm.arrays import flatten, lengths_to_offsets, unflatten

# Token ids are handed around as binary values that hold little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 512


class Vocabulary(Protocol):
    """Anything that can turn pre-tokens into token ids."""

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word of a binary column."""


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


@dataclass(frozen=True)
class RankVocabulary:
    """A vocabulary in which a token's id is also the rank of the merge that makes it."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([n]) not in self.ranks for n in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str | Path) -> "RankVocabulary":
        """Read a ``.tiktoken`` file: a token in Base64 and its rank on each line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word of a binary column."""
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            ids += self.merge(word)
            offsets.append(len(ids))
        return unflatten(np.array(ids, TOKEN_ID_DTYPE), offsets)

    def merge(self, word: bytes) -> list[int]:
        """Merge a word's parts, lowest rank and then leftmost first, in O(n log n)."""
        rank_of, size = self.ranks.get, len(word)
        if (whole := rank_of(word)) is not None:
            return [whole]
        # A part is known by its first byte. Its ``stop`` is 0 once it has joined the part before.
        stop = [*range(1, size + 1), 0]
        before = [*range(-1, size)]
        pairs = ((rank_of(word[n : n + 2]), n, n + 2) for n in range(size - 1))
        queue = [pair for pair in pairs if pair[0] is not None]
        heapify(queue)
        while queue:
            _, left, right = heappop(queue)
            middle = stop[left]
            if not middle or stop[middle] != right:
                continue
            stop[left], stop[middle], before[right] = right, 0, left
            if left and (rank := rank_of(word[before[left] : right])) is not None:
                heappush(queue, (rank, before[left], right))
            if right < size and (rank := rank_of(word[left : stop[right]])) is not None:
                heappush(queue, (rank, left, stop[right]))
        return [rank_of(word[start:end]) for start, end in enumerate(stop) if end]


@dataclass(frozen=True)
class JsonVocabulary:
    """A byte-level BPE tokenizer of the ``tokenizers`` library, which does the merging."""

    definition: str
    token_bytes: np.ndarray

    @classmethod
    def read(cls, path: str | Path) -> "JsonVocabulary":
        """Read a ``tokenizer.json``; refuse one that does more than split and merge."""
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        splitter = definition.get("pre_tokenizer") or {}
        model = definition["model"]
        extras = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        if (
            definition.get("normalizer")
            or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space")
            or not splitter.get("use_regex", True)
            or any(model.get(extra) for extra in extras)
            or not model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # Such a vocabulary spells each byte as one character.
        token_bytes = np.zeros(max(model["vocab"].values()) + 1, np.int32)
        token_bytes[list(model["vocab"].values())] = [
            len(token) for token in model["vocab"]
        ]
        ordinary = definition | {
            "added_tokens": [],
            "truncation": None,
            "padding": None,
        }
        return cls(json.dumps(ordinary, ensure_ascii=False), token_bytes)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word. The strings of special tokens are ordinary text."""
        # A task has one core, and each thread of the library would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        calls = (
            strings[n : n + _WORDS_PER_CALL]
            for n in range(0, len(strings), _WORDS_PER_CALL)
        )
        encoded = (
            tokenizer.encode_batch_fast(
                [call], is_pretokenized=True, add_special_tokens=False
            )
            for call in calls
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encoded), TOKEN_ID_DTYPE
        )
        token_edges = lengths_to_offsets(self.token_bytes[ids])
        return unflatten(ids, np.searchsorted(token_edges, flatten(words)[1]))
