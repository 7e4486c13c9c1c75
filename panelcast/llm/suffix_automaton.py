"""A word-level suffix automaton that tracks the first occurrence of each word sequence."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

Passage = tuple[Sequence[Hashable], int]


class SuffixAutomaton:
    """A generalized suffix automaton (Blumer et al., 1985), built in time and space linear in the number of words.

    Each passage includes the position of its first word, in any numbering that gives a text's words consecutive
    positions. Passages must be sorted by that position.

    A state represents the sequences that share the same set of end positions. For each state, ``moves`` holds its
    transitions by next word, ``length`` the length of its longest sequence, ``link`` its suffix link (the state of
    the longest suffix that also ends elsewhere), and ``first`` its earliest end position.
    """

    def __init__(self, passages: Iterable[Passage]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.length = [0]
        self.link = [-1]
        self.first = [0]
        transitions = self.moves
        length = self.length
        link = self.link
        first_end = self.first
        for words, start in passages:
            last = 0
            for position, word in enumerate(words, start):
                if word in transitions[last]:
                    last = self._exact_move(last, word)
                    continue
                state, last = last, len(transitions)
                transitions.append({})
                length.append(length[state] + 1)
                link.append(0)
                first_end.append(position)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = link[state]
                if state >= 0:
                    link[last] = self._exact_move(state, word)

    def _exact_move(self, state: int, word: Hashable) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        transitions = self.moves
        length = self.length
        link = self.link
        target = transitions[state][word]
        if length[target] == length[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        length.append(length[state] + 1)
        link.append(link[target])
        self.first.append(self.first[target])
        link[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = link[state]
        return clone

    def matching_statistics(self, words: Sequence[Hashable], start: int) -> list[int]:
        """Return, for each word, the length of the longest sequence ending there that also ends at an earlier position.

        ``start`` is the position of the first word.
        """
        transitions = self.moves
        length = self.length
        link = self.link
        first_end = self.first
        statistics, state, match_length = [], 0, 0
        for position, word in enumerate(words, start):
            while (target := transitions[state].get(word)) is None or first_end[
                target
            ] >= position:
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            else:
                state, match_length = target, match_length + 1
            statistics.append(match_length)
        return statistics
