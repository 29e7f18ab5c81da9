"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the pieces that end at each character. The Viterbi pass then tracks
only the best score and that path's token count, so it needs no lattice or backtracking.
"""

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from loanloom.llm.batches import apply_text_udf

# SentencePiece's whitespace marker, and its unknown-character penalty below the lowest piece score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_WORDS = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_CACHED_WORDS = 1 << 19


def zipf_score(rank: int) -> float:
    """Return a Zipf log2 probability for ``rank``, rounded to 1/16 so that sums are exact."""
    return -round(16 * math.log2(rank + 1)) / 16 - 4


@dataclass(frozen=True)
class TokenCounter:
    """Token counter matching SentencePiece's unigram encoder for the given pieces and scores."""

    model: bytes
    scores: Mapping[str, float]
    byte_fallback: bool

    @classmethod
    def from_file(cls, path: str, ranked: bool = False) -> "TokenCounter":
        """Load a SentencePiece model.

        A BPE model stores merge ranks where a unigram model stores log probabilities. With
        ``ranked``, each piece is assigned the :func:`zipf_score` of its id. Counts then match the
        resulting unigram model and only approximate those of the BPE encoder.
        """
        model = Path(path).read_bytes()
        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.vocab_size())
        special_checks = sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte
        score_fn = zipf_score if ranked else sp.get_score
        scores = {
            sp.id_to_piece(i): score_fn(i)
            for i in ids
            if not any(f(i) for f in special_checks)
        }
        return cls(model, scores, any(map(sp.is_byte, ids)))

    def count(self, text_col: str = "text") -> Column:
        """Count the tokens in each text, excluding start and end tokens; 0 if null or empty.

        Score ties go to the path with the longest final piece. With byte fallback, an
        out-of-vocabulary character counts as one token per UTF-8 byte; otherwise each run of such
        characters counts as one token.
        """
        # Copy so that the automaton and cache are not serialized; each task builds its own.
        return apply_text_udf(replace(self).count_texts, "BIGINT", text_col)

    def count_texts(self, texts: pa.Array) -> list[int]:
        """Count the tokens in a batch of texts; the executor-side part of :meth:`count`."""
        return [self._count_text(self._normalize(text)) for text in texts.to_pylist()]

    @cached_property
    def _normalize(self) -> Callable[[str], str]:
        return SentencePieceProcessor(model_proto=self.model).normalize

    @cached_property
    def _count_text(self) -> Callable[[str], int]:
        if _SPACE not in self.scores or any(
            _SPACE in p.lstrip(_SPACE) for p in self.scores
        ):
            return self._viterbi
        # No token crosses a word boundary, so words can be counted independently and cached.
        count_word = lru_cache(_CACHED_WORDS)(self._viterbi)
        return lambda text: sum(map(count_word, _WORDS.findall(text)))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    @cached_property
    def _unknown_score(self) -> float:
        return min(self.scores.values()) - _UNKNOWN_PENALTY

    def _matches(self, text: str):
        """Return matches as ``(end, (length, score, n_tokens))``, by end index, longest first.

        An ``n_tokens`` of 0 marks an unknown character that may continue a run of unknowns.
        """
        known = self._automaton.iter(text)
        if self._alphabet.issuperset(text):
            return known
        unknown = [
            (
                i,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self.byte_fallback else 0,
                ),
            )
            for i, character in enumerate(text)
            if character not in self._alphabet
        ]
        return sorted([*known, *unknown], key=itemgetter(0))

    def _viterbi(self, text: str) -> int:
        # Indexed by the path's last character; the extra entry at index -1 is the empty path.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * len(best_scores)
        last_n_tokens = [1] * len(best_scores)
        for end, (length, score, n_tokens) in self._matches(text):
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                counts[end] = counts[end - length] + (
                    n_tokens or last_n_tokens[end - 1]
                )
                last_n_tokens[end] = n_tokens
        return counts[len(text) - 1]
