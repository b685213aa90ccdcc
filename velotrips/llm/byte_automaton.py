"""One minimal automaton for many regular expressions, run over bytes many pieces at a time.

The expressions are joined into one nondeterministic automaton, made deterministic by subset
construction and reduced by merging states that behave alike. Its transitions are one flat array,
so a step for thousands of pieces of text is a single array lookup. It tells which expressions
occur in a piece; the exact spans are then read from the few pieces that hold any.
"""

from __future__ import annotations

import re
from re import _constants as ops
from re import _parser

import numpy as np

from velotrips.llm.text_arrays import TextSlice

PIECE_BYTES = 256  # about the length of the pieces that advance together
# Counted repeats are followed only this far, at the start of an expression and after something
# else, which keeps the joint automaton small; the exact expression decides on what is found.
LEADING_COUNT, LATER_COUNT = 10, 1
FEW_PIECES = 24  # pieces left over by the joint steps are finished one by one


class _Fragments:
    """States of the nondeterministic automaton: byte moves and free moves."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []
        self.begins: set[int] = set()  # where expressions start

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, tree, at: int, fold: bool) -> int:
        for op, arg in tree:
            at = self._one(op, arg, at, fold)
        return at

    def _one(self, op, arg, at: int, fold: bool) -> int:
        if op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
            low, high, body = arg
            most = LEADING_COUNT if at in self.begins else LATER_COUNT
            for _ in range(min(low, most)):
                at = self.add(body, at, fold)
            if high > most:
                loop = self.state()
                self.free[at].append(loop)
                self.free[self.add(body, loop, fold)].append(loop)
                return loop
            end = self.state()
            for _ in range(high - low):
                self.free[at].append(end)
                at = self.add(body, at, fold)
            self.free[at].append(end)
            return end
        if op is ops.BRANCH:
            end = self.state()
            for body in arg[1]:
                start = self.state()
                self.free[at].append(start)
                self.free[self.add(body, start, fold)].append(end)
            return end
        if op is ops.SUBPATTERN:
            _, on, off, body = arg
            return self.add(body, at, (fold or bool(on & re.IGNORECASE)) and not off & re.IGNORECASE)
        end = self.state()
        self.moves[at].append((_bytes_of(op, arg, fold), end))
        return end


def _bytes_of(op, arg, fold: bool) -> frozenset:
    if op is ops.LITERAL:
        found = {arg}
    elif op is ops.IN:
        found, inverse = set(), False
        for kind, value in arg:
            if kind is ops.NEGATE:
                inverse = True
            elif kind is ops.RANGE:
                found.update(range(value[0], value[1] + 1))
            else:
                found |= _bytes_of(kind, value, False)
        found = set(range(256)) - found if inverse else found
    else:
        raise ValueError(f"{op} is not supported in scanned expressions")
    if fold:
        found |= {ord(c) for b in found if b < 128 for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


class ByteAutomaton:
    """Finds which of ``expressions`` (bytes patterns, bit ``k`` for the ``k``-th) occur in text.

    ``breaks`` marks bytes that no expression can contain: no match spans one of them.
    """

    def __init__(self, expressions: list[bytes]):
        parts = _Fragments()
        first = parts.state()
        accepts, own = {}, {}
        for k, pattern in enumerate(expressions):
            start = parts.state()
            parts.free[first].append(start)
            parts.begins.add(start)
            end = parts.add(_parser.parse(pattern), start, False)
            parts.free[end].append(parts.state())
            accepts[len(parts.moves) - 1] = 1 << k
            own[len(parts.moves) - 1] = frozenset(range(start, len(parts.moves) - 1))

        reach = [self._free_reach(parts, s) for s in range(len(parts.moves))]
        used = np.zeros((256, 0), bool)
        sets = sorted({move for row in parts.moves for move, _ in row}, key=sorted)
        if sets:
            used = np.array([[b in s for s in sets] for b in range(256)])
        _, examples, classes = np.unique(used, axis=0, return_index=True, return_inverse=True)
        self.classes = classes.ravel().astype(np.int64)
        self.breaks = ~used.any(axis=1)

        begin = reach[first]
        known, table, todo = {begin: 0}, [], [begin]
        for here in todo:
            row = []
            for byte in examples:
                to = set(begin)
                for s in here:
                    for allowed, target in parts.moves[s]:
                        if byte in allowed:
                            to |= reach[target]
                for end in accepts.keys() & to:  # found: how the match goes on does not matter
                    to -= own[end] - begin
                to = frozenset(to)
                if to not in known:
                    known[to] = len(known)
                    todo.append(to)
                row.append(known[to])
            table.append(row)
        found = np.array([sum(bit for s, bit in accepts.items() if s in states) for states in known], np.int64)
        table, found = self._merged(np.array(table), found)
        self.n_states, width = table.shape
        self.moves = (table * width).ravel()  # a state is the place of its row
        self.found = np.repeat(found, width)

    @staticmethod
    def _free_reach(parts: _Fragments, start: int) -> frozenset:
        seen, todo = {start}, [start]
        while todo:
            for s in parts.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)

    @staticmethod
    def _merged(table: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least automaton that behaves alike, its start state first."""
        _, group = np.unique(found, return_inverse=True)
        while True:
            _, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
            finer = finer.ravel()
            if finer.max() == group.max():
                break
            group = finer
        _, first = np.unique(finer, return_index=True)
        order = np.argsort(first)  # the start state is the first of its group
        rename = np.empty(len(order), np.int64)
        rename[order] = np.arange(len(order))
        return rename[finer[table[first[order]]]], found[first[order]]

    def scan(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start byte, end byte and found expressions of every piece that holds any."""
        data = texts.data
        stops = np.flatnonzero(self.breaks[data])
        if len(stops):
            near = np.searchsorted(stops, np.arange(PIECE_BYTES, len(data), PIECE_BYTES))
            cuts = np.concatenate([texts.offsets, stops[near[near < len(stops)]]])
        else:
            cuts = texts.offsets
        cuts = np.unique(cuts)
        starts, lengths = cuts[:-1], np.diff(cuts)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        codes = self.classes[data]
        state = np.zeros(len(starts), np.int64)
        found = np.zeros(len(starts), np.int64)
        longer = np.searchsorted(-lengths, -np.arange(lengths[0] + 1 if len(lengths) else 1), "left")
        step = 0
        while step < len(longer) - 1 and longer[step] > FEW_PIECES:
            n = longer[step]
            state[:n] = self.moves[state[:n] + codes[starts[:n] + step]]
            found[:n] |= self.found[state[:n]]
            step += 1
        for i in range(longer[step] if step < len(longer) else 0):
            at, seen = int(state[i]), int(found[i])
            for code in codes[starts[i] + step : starts[i] + lengths[i]].tolist():
                at = self.moves.item(at + code)
                seen |= self.found.item(at)
            found[i] = seen
        hits = np.flatnonzero(found)
        hits = hits[np.argsort(starts[hits])]
        return starts[hits], starts[hits] + lengths[hits], found[hits]
