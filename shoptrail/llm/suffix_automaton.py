"""A word-level suffix automaton for finding long substrings that also occur in a reference text."""

from collections.abc import Hashable, Iterable, Sequence

import numpy as np


class SuffixAutomaton:
    """Accepts every contiguous word sequence in the added passages, using at most two states per word."""

    def __init__(self, passages: Iterable[Sequence[Hashable]] = ()):
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._last = 0
        for passage in passages:
            self.add(passage)

    def _append(self, word: Hashable) -> int:
        """Append a word to the reference and return the length of the longest suffix that also occurs earlier."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state, new_state = self._last, len(transitions)
        self._last = new_state
        transitions.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state < 0:
            return 0
        target = transitions[state][word]
        match_length = lengths[state] + 1
        if lengths[target] == match_length:
            links[new_state] = target
            return match_length
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(match_length)
        links[target] = links[new_state] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return match_length

    def add(self, words: Sequence[Hashable]) -> np.ndarray:
        """Add a passage and return its matching statistics against all preceding text, including its own prefix."""
        match_lengths = np.fromiter(map(self._append, words), np.int64, len(words))
        # Append a unique separator so that matches cannot cross passage boundaries.
        self._append((len(self._moves),))
        return match_lengths

    def matching_statistics(self, words: Sequence[Hashable]) -> np.ndarray:
        """Return, for each word, the length of the longest sequence ending there that occurs in the reference."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state = match_length = 0
        match_lengths = []
        for word in words:
            while (target := transitions[state].get(word)) is None and state:
                state = links[state]
                match_length = lengths[state]
            if target is not None:
                state, match_length = target, match_length + 1
            match_lengths.append(match_length)
        return np.array(match_lengths, np.int64)
