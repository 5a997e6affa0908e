"""Unicode character classification and pre-tokenization for byte-level BPE."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from tillbook.llm.arrays import flatten, unflatten

OTHER, LETTER, NUMBER, SPACE = range(4)

# The split pattern of GPT-2 style vocabularies, implemented by ``pre_tokenize``.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Unicode adds letters every year, so the classes come from the regex engine of the tokenizer
    that the pre-tokens must match (tiktoken) rather than from Python's.
    """
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    byte_ranks = {bytes([n]): n for n in range(256)}
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        encoding = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[decode_code_points(bytes(encoding.encode_ordinary(all_chars)))] = (
            char_class
        )
    return classes


def decode_code_points(utf8: bytes | np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(str(utf8, "utf-8").encode("utf-32-le"), "<u4")


def classify_bytes(utf8: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(utf8).translate(classes[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(utf8 >= 0x80)
    code_points = decode_code_points(utf8[non_ascii])
    byte_classes[non_ascii] = np.repeat(
        classes[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes


def pre_tokenize(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of ``SPLIT_PATTERN`` in order, and the number of matches per text.

    With two exceptions, the pattern splits wherever the character class changes. This allows a
    vectorized split over the whole column, which is several times faster than regex matching.
    """
    content, text_offsets = flatten(texts)
    byte_classes = classify_bytes(content, classes)
    is_text_start = np.zeros(len(content) + 1, bool)
    is_text_start[text_offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before other text; a plain space prefixes that text.
    is_space = byte_classes == SPACE
    after_space = (
        np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]) + 1
    )
    last_space = after_space - 1
    while (is_continuation := (content[last_space] & 0xC0) == 0x80).any():
        last_space -= is_continuation
    is_boundary[last_space] = True
    is_boundary[after_space] = content[last_space] != 0x20

    # An apostrophe that starts a pre-token is merged with any contraction suffix that follows it.
    apostrophes = np.flatnonzero((content == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[content[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    boundaries = np.flatnonzero(is_boundary)
    return unflatten(content, boundaries), np.diff(
        np.searchsorted(boundaries, text_offsets)
    )
