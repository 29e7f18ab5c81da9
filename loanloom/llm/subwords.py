"""Subword tokenization with a byte-level BPE vocabulary in tiktoken's file format."""

import os
import re
from binascii import a2b_base64
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import tiktoken

# Pre-tokenization pattern used by the public GPT-2 family of vocabularies.
_SPLIT_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
_SPLIT = _SPLIT_WORDS + r"|\s+(?!\S)|\s+"
# The lookahead doubles the cost per word and is only needed for consecutive whitespace.
_SPLIT_LINES = _SPLIT_WORDS + r"|\s"
_CONSECUTIVE_WHITESPACE = re.compile(r"[^\S\n][^\S\n]")
_WORDS_PER_CALL = 512

# BPE merging is quadratic in word length, so long texts are encoded in segments. Segments end at
# a word boundary, leaving the tokens unchanged, unless the segment contains no such boundary.
_SEGMENT_CHARACTERS = 8192
_SEGMENTS = re.compile(
    rf".{{1,{_SEGMENT_CHARACTERS}}}(?:\Z|(?<=\S)(?=[ \n]))|.{{{_SEGMENT_CHARACTERS}}}",
    re.DOTALL,
)
# Sentinel id outside any vocabulary. No token spans it, so it separates words within a batch.
_WORD_END = 1 << 31


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class SubwordTokenizer:
    """BPE tokenizer whose vocabulary is read once and serialized with the tasks.

    ``end`` is the end token id, the first id after the vocabulary.
    """

    def __init__(self, path: str):
        self._listing = Path(path).read_bytes()
        self.end = len(self._listing.splitlines())
        self.dtype = np.dtype("<u2" if self.end < 1 << 16 else "<u4")

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        fields = self._listing.split()
        return dict(
            zip(map(a2b_base64, fields[::2]), map(int, fields[1::2]), strict=True)
        )

    def _splitting(self, pattern: str, separator: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=pattern,
            mergeable_ranks=self._ranks,
            special_tokens={separator: _WORD_END},
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._splitting(_SPLIT, "\n")

    @cached_property
    def _line_encoding(self) -> tiktoken.Encoding:
        # Newlines are ordinary tokens here. tiktoken requires a special token, and this one never
        # matches because no line is empty.
        return self._splitting(_SPLIT_LINES, "\n\n")

    def encode(
        self, texts: Iterable[str], add_end: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        encode = self._encoding.encode_ordinary
        ids = []
        offsets = [0]
        for text in texts:
            for segment in (
                [text] if len(text) <= _SEGMENT_CHARACTERS else _SEGMENTS.findall(text)
            ):
                ids += encode(segment)
            if add_end:
                ids.append(self.end)
            offsets.append(len(ids))
        return np.array(ids, self.dtype), np.diff(offsets)

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, for UTF-8 words without newlines; prefixes each with a space."""
        if not len(words) or max(map(len, words)) >= _SEGMENT_CHARACTERS:
            return self.encode(" " + word.decode(errors="replace") for word in words)
        ids = np.concatenate(
            [self._encode_lines(batch) for batch in batched(words, _WORDS_PER_CALL)]
        )
        is_end = ids == _WORD_END
        return (
            ids[~is_end].astype(self.dtype),
            np.diff(np.flatnonzero(is_end), prepend=-1) - 1,
        )

    def _encode_lines(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the token ids of the words, with ``_WORD_END`` after each word."""
        lines = (b" %b\n" % b"\n ".join(words)).decode(errors="replace")
        encoding = (
            self._encoding
            if _CONSECUTIVE_WHITESPACE.search(lines)
            else self._line_encoding
        )
        ids = encoding.encode_to_numpy(lines, allowed_special="all")
        return np.where(ids == ids[-1], _WORD_END, ids)
