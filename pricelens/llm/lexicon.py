"""Matches words against a lexicon with up to one spelling mistake."""

from __future__ import annotations

from collections.abc import Collection, Iterable

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‘’…¿¡"
#: Shorter terms must be spelled exactly, since too many ordinary words are one edit away.
FUZZY_LENGTH = 5
KNOWN_TOKENS = 500_000


class LexiconAutomaton(dict):
    """Maps a token to the term it stands for and the number of edits, or to None.

    A token stands for a term if it begins with it, or if as a whole it is one
    edit away; with ``swaps``, two neighbouring letters in the wrong order are
    one edit too. The automaton is the intersection of the lexicon's trie with the
    Levenshtein automata of all terms: a state is the set of trie nodes that the
    letters read so far can reach, with the fewest edits for each. States and
    moves are built when first needed; most tokens reach the empty state after a
    few letters. Results are kept, up to ``KNOWN_TOKENS``.
    """

    def __init__(self, terms: Iterable[str], innocent: Collection[str] = (), swaps: bool = False) -> None:
        super().__init__()
        self.innocent = set(innocent)
        self.swapped: dict[str, set[str]] = {}
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in sorted(terms):
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][c]
            self.term[node] = term
            for i in range(len(term) - 1 if swaps and len(term) >= FUZZY_LENGTH else 0):
                self.swapped.setdefault(term[:i] + term[i + 1] + term[i] + term[i + 2 :], set()).add(term)
        self.states: dict[frozenset[tuple[int, int]], int] = {}
        self.nodes: list[frozenset[tuple[int, int]]] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._state({0: 0})

    def _state(self, edits: dict[int, int]) -> int:
        """Number of the state with these nodes, and with those that a skipped letter leads to."""
        reached = dict(edits)
        for node, k in edits.items():
            for child in self.children[node].values() if k == 0 else ():
                reached.setdefault(child, 1)
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.nodes)
            self.nodes.append(key)
            self.moves.append({})
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        if letter not in self.moves[state]:
            edits: dict[int, int] = {}

            def reach(node: int, k: int) -> None:
                if k <= 1:
                    edits[node] = min(k, edits.get(node, k))

            for node, k in self.nodes[state]:
                reach(node, k + 1)  # a letter too many
                for c, child in self.children[node].items():
                    reach(child, k + (c != letter))
            self.moves[state][letter] = self._state(edits)
        return self.moves[state][letter]

    def __missing__(self, token: str) -> tuple[str, int] | None:
        if len(self) > KNOWN_TOKENS:
            self.clear()
        found = self[token] = self.match(token.strip(PUNCTUATION))
        return found

    def match(self, word: str) -> tuple[str, int] | None:
        state = self.start
        for letter in word:
            state = self._move(state, letter)
            nodes = self.nodes[state]
            if not nodes:
                break
            exact = [self.term[node] for node, k in nodes if k == 0 and self.term[node]]
            if exact:
                return exact[0], 0
        near = {self.term[node] for node, k in self.nodes[state] if k == 1 and self.term[node] and len(self.term[node]) >= FUZZY_LENGTH}
        near = sorted(near | self.swapped.get(word, set()))
        return (near[0], 1) if near and word not in self.innocent else None
