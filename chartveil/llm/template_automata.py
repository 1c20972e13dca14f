"""Compile templates with optional and replaceable regions into word-level finite automata.

The markup follows the SPDX license template syntax:

- ``<<beginOptional>> ... <<endOptional>>`` marks an optional region, and may be nested.
- ``<<var;name="...";match="...">>`` is replaceable. ``match`` is a ``|``-separated list of phrases or a wildcard:
  ``.{m,n}`` matches m to n words, and ``.+`` or ``.*`` matches lazily until the rest of the template matches.
- Everything else is mandatory and must match word for word. ASCII case, punctuation and whitespace are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartveil.llm.arrays import concat_ranges, run_offsets
from chartveil.llm.texts import ALPHANUMERIC_TABLE, TextBatch, WordSpans

_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_VAR_MATCH_PATTERN = re.compile(r'var\s*;.*?\bmatch="([^"]*)"', re.DOTALL)
_BOUNDED_WILDCARD_PATTERN = re.compile(r"\.\{(\d+),(\d+)\}")
_UNBOUNDED_WILDCARD_MIN_WORDS = {".+": 1, ".*": 0}


class Template(NamedTuple):
    name: str
    label: str
    markup: str


class _Transition(NamedTuple):
    """A transition to a later state that consumes the word with ID ``word``, or any ``fewest`` to ``most`` words.

    If ``most`` is None, the transition is bounded only by the end of the text.
    """

    target: int
    word: int | None = None
    fewest: int = 0
    most: int | None = 0


class Automaton:
    """An acyclic NFA with topologically ordered states: the first is the start state and the last is accepting."""

    def __init__(self, markup: str, word_to_id: dict[bytes, int]) -> None:
        """Compile ``markup`` and add its words to ``word_to_id``."""
        self._word_numbers = word_to_id
        self._edges: list[list[_Transition]] = [[]]
        open_regions = []
        for index, part in enumerate(_TAG_PATTERN.split(markup)):
            if index % 2 == 0:
                self._add_wording(self._last, part)
            elif part.startswith("beginOptional"):
                open_regions.append(self._last)
            elif part == "endOptional" and open_regions:
                self._add_state([open_regions.pop(), self._last])
            elif var_match := _VAR_MATCH_PATTERN.match(part):
                self._add_replaceable(var_match[1])
            else:
                raise ValueError(f"unexpected <<{part}>> in a template")
        if open_regions:
            raise ValueError("an optional region of a template is not closed")
        self._first_words = self._find_first_words()
        self.mandatory_words = self._count_mandatory_words()

    def find(
        self, word_ids: np.ndarray, vocab_positions: np.ndarray, words: WordSpans
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end position of each match in ``words``.

        Unbounded wildcards consume as few words as possible; otherwise the longest match is preferred.
        ``word_ids`` holds each word's vocabulary ID, and ``vocab_positions`` the positions of in-vocabulary words.
        All candidate matches advance together, state by state, and are merged when they reach the same state at
        the same position.
        """
        starts = vocab_positions[np.isin(word_ids[vocab_positions], self._first_words)]
        pending = {
            0: [
                np.stack(
                    [
                        starts,
                        starts,
                        words.offsets[words.rows(starts) + 1],
                        np.zeros_like(starts),
                    ]
                )
            ]
        }
        while pending and (state := min(pending)) != self._last:
            candidates = _best_states_by_position(pending.pop(state))
            for transition in self._edges[state]:
                for advanced in _apply_transition(transition, candidates, word_ids):
                    if advanced.size:
                        pending.setdefault(transition.target, []).append(advanced)
        if not pending:
            return starts[:0], starts[:0]
        starts, ends, _, skipped = _best_states_by_position(pending[self._last])
        order = np.lexsort((-ends, skipped, starts))
        best = order[run_offsets(starts[order])[:-1]]
        return starts[best], ends[best]

    @property
    def _last(self) -> int:
        return len(self._edges) - 1

    def _add_state(
        self, sources: Sequence[int], **transition_kwargs: int | None
    ) -> int:
        self._edges.append([])
        for source in sources:
            self._edges[source].append(_Transition(self._last, **transition_kwargs))
        return self._last

    def _add_wording(self, state: int, phrase: str) -> int:
        words = TextBatch.of(pa.array([phrase])).words(ALPHANUMERIC_TABLE)
        for word in words.take(np.arange(len(words))).to_pylist():
            word_id = self._word_numbers.setdefault(word, len(self._word_numbers))
            state = self._add_state([state], word=word_id, fewest=1, most=1)
        return state

    def _add_replaceable(self, pattern: str) -> None:
        source = self._last
        if pattern in _UNBOUNDED_WILDCARD_MIN_WORDS:
            self._add_state(
                [source], fewest=_UNBOUNDED_WILDCARD_MIN_WORDS[pattern], most=None
            )
        elif bounds := _BOUNDED_WILDCARD_PATTERN.fullmatch(pattern):
            self._add_state([source], fewest=int(bounds[1]), most=int(bounds[2]))
        elif set(pattern) & set("\\[](){}*+?"):
            raise ValueError(
                f"{pattern!r} is neither a list of wordings nor a number of words"
            )
        else:
            self._add_state(
                [self._add_wording(source, phrase) for phrase in pattern.split("|")]
            )

    def _find_first_words(self) -> list[int]:
        epsilon_closure, first_words = {0}, []
        for state, transitions in enumerate(self._edges):
            for transition in transitions if state in epsilon_closure else ():
                if transition.most == 0:
                    epsilon_closure.add(transition.target)
                else:
                    first_words.append(transition.word)
        if self._last in epsilon_closure or None in first_words:
            raise ValueError(
                "a template needs mandatory wording, and cannot begin with arbitrary words"
            )
        return first_words

    def _count_mandatory_words(self) -> int:
        """Return the minimum number of literal words on any path from the start state to the accepting state."""
        min_words = [0] * len(self._edges)
        for state in reversed(range(self._last)):
            min_words[state] = min(
                min_words[transition.target] + (transition.word is not None)
                for transition in self._edges[state]
            )
        return min_words[0]


class TemplateSet:
    """Compiled automata for several templates, with a shared vocabulary."""

    def __init__(self, templates: Sequence[Template]) -> None:
        word_to_id: dict[bytes, int] = {}
        self.automata = [
            Automaton(template.markup, word_to_id) for template in templates
        ]
        self._vocabulary = pa.array(list(word_to_id), pa.binary())

    def find(self, words: WordSpans) -> np.ndarray:
        """Return an array with rows (template index, start, end) and one column per match, sorted by start."""
        word_ids = (
            pc.index_in(words.take(np.arange(len(words))), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        vocab_positions = np.flatnonzero(word_ids >= 0)
        matches = [np.zeros((3, 0), np.int64)]
        for template_index, automaton in enumerate(self.automata):
            starts, ends = automaton.find(word_ids, vocab_positions, words)
            matches.append(
                np.stack([np.full(len(starts), template_index), starts, ends])
            )
        all_matches = np.hstack(matches)
        return all_matches[:, np.argsort(all_matches[1], kind="stable")]


def _best_states_by_position(batches: list[np.ndarray]) -> np.ndarray:
    """Keep one candidate per position: the one with the fewest skipped words, breaking ties by earliest start.

    Candidate arrays have four rows: start, current position, end of text, and words skipped by unbounded wildcards.
    """
    candidates = np.hstack(batches)
    starts, positions, _, skipped = candidates
    candidates = candidates[:, np.lexsort((starts, skipped, positions))]
    return candidates[:, run_offsets(candidates[1])[:-1]]


def _apply_transition(
    transition: _Transition, candidates: np.ndarray, word_ids: np.ndarray
) -> list[np.ndarray]:
    if transition.most is None:
        return [_apply_unbounded_wildcard(candidates, transition.fewest)]
    _, positions, text_ends, _ = candidates
    is_match = (
        True
        if transition.word is None
        else word_ids.take(positions, mode="clip") == transition.word
    )
    steps = range(transition.fewest, transition.most + 1)
    return [
        candidates[:, is_match & (positions + step <= text_ends)]
        + [[0], [step], [0], [0]]
        for step in steps
    ]


def _apply_unbounded_wildcard(candidates: np.ndarray, min_words: int) -> np.ndarray:
    """Advance ``candidates``, which must be sorted by position, to every later position in their texts.

    Each position is assigned to the nearest preceding candidate, so there are never more candidates than words.
    """
    candidates = candidates[:, candidates[1] + min_words <= candidates[2]]
    range_starts = candidates[1] + min_words
    range_ends = candidates[2] + 1
    range_ends[:-1] = np.minimum(range_ends[:-1], range_starts[1:])
    starts, positions, text_ends, skipped = np.repeat(
        candidates, range_ends - range_starts, axis=1
    )
    new_positions = concat_ranges(range_starts, range_ends - range_starts)
    return np.stack(
        [starts, new_positions, text_ends, skipped + new_positions - positions]
    )
