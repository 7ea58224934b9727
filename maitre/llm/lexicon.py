"""Vectorized fuzzy matching of words against a trie of terms using Levenshtein automata."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from maitre.llm.arrays import sizes_to_bounds, concat_ranges
from maitre.llm.words import text_bytes

# Number of letters in a term per allowed edit. Shorter terms require an exact match.
LETTERS_PER_EDIT = 5

_NONE = -1


class Term(NamedTuple):
    """A lowercase word. If ``stem`` is set, it also matches as a prefix."""

    text: str
    stem: bool = False


class Matches(NamedTuple):
    """Indices of matching words in ascending order, with their nearest terms and edit distances."""

    words: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


class Lexicon:
    """Matches words within ``max_edits`` insertions, deletions or substitutions of a term."""

    def __init__(self, terms: Sequence[Term], max_edits: int = 1):
        # Deduplicate by text. Stems sort last, so they override whole-word terms.
        self.terms = list({term.text: term for term in sorted(terms)}.values())
        self._max_edits = max_edits
        edges: dict[tuple[int, int], int] = {}
        terminal_nodes = []
        for term in self.terms:
            node = 0
            for letter in term.text:
                node = edges.setdefault((node, ord(letter)), len(edges) + 1)
            terminal_nodes.append(node)

        parents, letters = np.array(sorted(edges), np.int64).reshape(-1, 2).T
        self._children = np.array([edges[edge] for edge in sorted(edges)], np.int32)
        self._child_bounds = np.searchsorted(parents, np.arange(len(edges) + 2))
        # Letters outside the terms' alphabet map to the last symbol, which has no transitions.
        alphabet = np.unique(letters)
        self._symbols = np.full(letters.max(initial=0) + 2, len(alphabet), np.int32)
        self._symbols[alphabet] = np.arange(len(alphabet))
        self._steps = np.full((len(edges) + 1, len(alphabet) + 1), _NONE, np.int32)
        self._steps[parents, self._symbols[letters]] = self._children

        self._term_at, self._stem_at, self._edits_at = np.full(
            (3, len(edges) + 1), _NONE
        )
        for term_id, (term, node) in enumerate(zip(self.terms, terminal_nodes)):
            self._term_at[node], self._edits_at[node] = (
                term_id,
                len(term.text) // LETTERS_PER_EDIT,
            )
            if term.stem:
                self._stem_at[node] = term_id

    def match(self, words: pa.Array) -> Matches:
        """Find each word's nearest term by intersecting its Levenshtein automaton with the trie.

        A product state is (word, input position, trie node, edits used). All states advance
        together and are pruned as soon as they have no transition, so the cost depends on the few
        terms similar to each word and is nearly independent of the lexicon size.
        """
        text = text_bytes(words)[0].tobytes().decode() + "\0"
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols = self._symbols[np.minimum(code_points, len(self._symbols) - 1)]
        bounds = sizes_to_bounds(pc.utf8_length(words).to_numpy())

        states = np.zeros((4, len(words)), np.int32)
        states[0], states[1] = np.arange(len(words)), bounds[:-1]
        matches = [np.zeros((3, 0), np.int64)]
        while states.size:
            word, pos, node, edits = states
            has_input = pos < bounds[word + 1]
            is_word_match = ~has_input & (edits <= self._edits_at[node])
            is_stem_match = (edits == 0) & (self._stem_at[node] != _NONE)
            for accepted, terms in (
                (is_word_match, self._term_at),
                (is_stem_match, self._stem_at),
            ):
                matches.append(
                    np.stack([word[accepted], edits[accepted], terms[node[accepted]]])
                )

            next_node = self._steps[node, symbols[pos]]
            active = np.flatnonzero(has_input & (next_node != _NONE))
            advanced = np.stack(
                [word[active], pos[active] + 1, next_node[active], edits[active]]
            )
            can_edit = edits < self._max_edits
            states = np.hstack(
                [advanced, *self._edit(states[:, can_edit], has_input[can_edit])]
            )

        word, edits, term = np.unique(np.hstack(matches), axis=1)
        nearest = np.flatnonzero(np.diff(word, prepend=_NONE))
        return Matches(word[nearest], term[nearest], edits[nearest])

    def _edit(self, states: np.ndarray, has_input: np.ndarray) -> list[np.ndarray]:
        """Return the states reached by one insertion, deletion or substitution in the term."""
        states[3] += 1
        child_starts = self._child_bounds[states[2]]
        fanout = self._child_bounds[states[2] + 1] - child_starts
        deletions = np.repeat(states, fanout, axis=1)
        deletions[2] = self._children[concat_ranges(child_starts, fanout)]
        insertions = states[:, has_input]
        substitutions = deletions[:, np.repeat(has_input, fanout)]
        insertions[1] += 1
        substitutions[1] += 1
        return [insertions, deletions, substitutions]
