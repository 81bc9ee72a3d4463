"""A deterministic automaton over token sequences, compiled from BPE merges.

The automaton accepts exactly the sequences that byte-pair encoding can
produce.  It starts as one state in which every base symbol loops.  Each merge
``(left, right)``, in order of priority, adds a gadget:

* reading ``left`` now leads to a copy of its former target that lacks the arc
  ``right`` (those two tokens would have been merged), and
* wherever ``left`` could be read, the merged token can be read too, and leads
  to where ``right`` led before.

All arcs of a token share one target, so a state is named by the last token
read, and a gadget is three numbers: the merge's priority and its two parts.
``follows`` walks the gadgets of two neighbouring tokens from the latest merge
back to the base symbols; it is the transition function, and its answers are
kept in a transition table that fills as words are encoded.

Every prefix of a word has exactly one accepted sequence.  One pass over the
word therefore finds, for each position, the one token that can end there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import ahocorasick

#: Priority of symbols that no merge makes, and of the time after all merges.
BASE, END = -1, 1 << 60

#: Symbols from which a word is read in one pass over all positions; each new start of a search copies the word.
LONG_WORD = 500

#: Entries kept in a transition table before it starts afresh.
TABLE_ENTRIES = 2_000_000


class Remembered(dict):
    """Results of ``compute`` by argument; starts afresh when it holds ``most``."""

    def __init__(self, compute: Callable, most: int = 500_000):
        self.compute, self.most = compute, most

    def __missing__(self, key: str | int):
        if len(self) >= self.most:
            self.clear()
        found = self[key] = self.compute(key)
        return found


class MergeAutomaton:
    """Transitions between tokens of one vocabulary.

    ``tokens`` lists the strings of the tokens by id.  ``parts`` maps a merged
    token's id to ``(left id, right id)``; ``born`` to its merge's priority
    (smaller merges first; equal ones from left to right).  Tokens without
    parts are base symbols.  With ``any_split`` two neighbours merge whenever
    their joined string is a token, not only when they are its listed parts.
    """

    def __init__(self, tokens: dict[int, str], parts: dict[int, tuple[int, int]], born: dict[int, int], any_split: bool = False):
        self.text = tokens
        self.ids = {tokens[i]: i for i in tokens}
        self.parts = parts
        self.born = born
        self.any_split = any_split
        self.merges = {pair: born[i] for i, pair in parts.items()}
        self.sizes = {i: len(t) for i, t in tokens.items()}
        self.matcher = ahocorasick.Automaton()  # finds the tokens that end at a position, the longest first
        for i, t in tokens.items():
            self.matcher.add_word(t, (len(t), i))
        self.matcher.make_automaton()
        self.shorter = {}  # the longest other token that a token starts with
        for t, i in self.ids.items():
            starts = (self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids)
            self.shorter[i] = next(starts, None)
        self.table = Remembered(self.can_read, TABLE_ENTRIES)

    def priority(self, left: int, right: int) -> int:
        """When these two neighbours would merge; ``END`` if never."""
        if self.any_split:
            merged = self.ids.get(self.text[left] + self.text[right])
            return END if merged is None else self.born.get(merged, END)
        return self.merges.get((left, right), END)

    def follows(self, last: int, token: int) -> bool:
        """Whether ``token`` can be read in the state that ``last`` leads to."""
        until, left, right = END, last, token
        while self.priority(left, right) >= until:
            a, b = self.born.get(left, BASE), self.born.get(right, BASE)
            if a == b == BASE:
                return True
            if a > b:
                until, left = min(until, a), self.parts[left][1]
            else:
                until, right = min(until, b + 1), self.parts[right][0]
        return False

    def can_read(self, arc: int) -> bool:
        """The entry of the transition table for ``last token << 32 | next token``."""
        return arc < 0 or self.follows(arc >> 32, arc & 0xFFFFFFFF)  # anything can follow an unknown symbol

    def ends(self, word: str) -> list[int]:
        """The token that ends at each position of ``word``, ``-1`` for an unknown symbol."""
        table, found, done = self.table, [-1] * len(word), -1
        for end, (size, token) in self.matcher.iter(word):
            if end == done:
                continue
            if size <= end and (last := found[end - size]) >= 0 and not table[last << 32 | token]:
                continue
            found[end], done = token, end
        return found

    def encode_in_one_pass(self, word: str) -> list[int]:
        """The same as ``encode``, in time proportional to the length of the word."""
        found, at, out, sizes = self.ends(word), len(word), [], self.sizes
        while at:
            token = found[at - 1]
            out.append(token)
            at -= sizes[token] if token >= 0 else 1
        return out[::-1]

    def encode(self, word: str) -> list[int]:
        """Token ids of ``word``; an unknown symbol gives ``-1``.

        Reads the longest token each time.  Where the table lacks its arc, a
        shorter one is read, or the last one is taken back.  Only one sequence of
        tokens leads to a position, so one that led nowhere is not tried again.
        """
        if len(word) > LONG_WORD:
            return self.encode_in_one_pass(word)
        table, sizes, shorter, out, at, closed = self.table, self.sizes, self.shorter, [], 0, set()
        while at < len(word):
            for end, (size, token) in self.matcher.iter_long(word, at):
                if end >= at + size:
                    out += [-1] * (end + 1 - size - at)
                    at = end + 1 - size
                if end + 1 in closed or out and not table[out[-1] << 32 | token]:
                    break
                out.append(token)
                at = end + 1
            else:
                return out + [-1] * (len(word) - at)
            while True:
                token = shorter.get(token)
                if token is None:
                    closed.add(at)
                    token = out.pop()
                    at -= sizes[token]
                elif at + sizes[token] not in closed and (not out or table[out[-1] << 32 | token]):
                    out.append(token)
                    at += sizes[token]
                    break
        return out


def merged_parts(word: str, ids: dict[str, int], born: dict[int, int]) -> list[str]:
    """Merge the symbols of ``word`` step by step and return the last two parts, or what remains.

    Used while compiling: it tells how a token itself comes about when any two
    neighbours may merge that form a token.
    """
    parts = list(word)
    while len(parts) > 2:
        ranked = [(born.get(ids.get(a + b, -1), END), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        when, i = min(ranked)
        if when == END:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def from_merges(vocab: dict[str, int], merges: Iterable[tuple[str, str]]) -> MergeAutomaton:
    """Automaton of a vocabulary whose merges are listed in order of priority."""
    parts, born, made = {}, {}, set()
    for when, (left, right) in enumerate(merges):
        token = vocab[left + right]
        if token not in parts:
            parts[token], born[token] = (vocab[left], vocab[right]), when
            made.add(left + right)
    tokens = {i: t for t, i in vocab.items() if len(t) == 1 or t in made}
    return MergeAutomaton(tokens, parts, born)


def from_scores(pieces: dict[str, tuple[int, float]]) -> MergeAutomaton:
    """Automaton of pieces with scores: of all neighbours that form a piece, the highest score merges first.

    ``pieces`` maps a piece to its id and score.  Pieces that merging never
    yields are left out.
    """
    order = {s: i for i, s in enumerate(sorted({s for _, s in pieces.values()}, reverse=True))}
    ids = {p: i for p, (i, _) in pieces.items()}
    born = {i: order[s] for p, (i, s) in pieces.items() if len(p) > 1}
    tokens, parts = {}, {}
    for piece, i in ids.items():
        if len(piece) == 1:
            tokens[i] = piece
            continue
        halves = merged_parts(piece, ids, born)
        if len(halves) == 2 and all(h in ids for h in halves):
            tokens[i], parts[i] = piece, (ids[halves[0]], ids[halves[1]])
    return MergeAutomaton(tokens, parts, {i: born[i] for i in parts}, any_split=True)
