"""A minimal acyclic transducer from words to token ids, kept in one file that workers map into memory.

Reading a word byte by byte, the transducer gives out token ids along the way.
States from which the same rest of a word leads to the same rest of the ids are one
state, so words share their ends as well as their beginnings. Ids are given out as early
as they are certain, which is what makes such states alike.

The file is one array of 32-bit integers: the lengths of the parts, then the parts.
Workers on a machine map the same file, so it is in memory once however many there are.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

#: Longer words are left out of a lexicon.
LONGEST_WORD = 48


def _shared_start(parts: list[tuple[int, ...]]) -> tuple[int, ...]:
    """The ids with which all of the sequences begin."""
    low, high = min(parts), max(parts)
    n = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    return low[:n]


def build(words: dict[bytes, tuple[int, ...]]) -> np.ndarray:
    """Compile words and their ids. Words over ``LONGEST_WORD`` bytes are refused."""
    order = sorted(words)
    if order and max(map(len, order)) > LONGEST_WORD:
        raise ValueError(f"a word is longer than {LONGEST_WORD} bytes")
    states: dict[tuple, int] = {}
    outputs: dict[tuple[int, ...], int] = {(): 0}

    def state_of(low: int, high: int, depth: int) -> tuple[int, tuple[int, ...]]:
        """The state for the rests of ``order[low:high]`` after ``depth`` bytes, and the ids they all begin with."""
        final, edges = None, []
        if low < high and len(order[low]) == depth:
            final = words[order[low]]
            low += 1
        while low < high:
            start = order[low][:depth + 1]
            end = bisect_left(order, start[:-1] + bytes([start[-1] + 1]), low, high) if start[-1] < 255 else high
            edges.append((start[-1], *state_of(low, end, depth + 1)))
            low = end
        parts = [ids for _, _, ids in edges] + ([final] if final is not None else [])
        shared = _shared_start(parts) if parts else ()
        cut = len(shared)
        key = (None if final is None else final[cut:], tuple((label, target, ids[cut:]) for label, target, ids in edges))
        return states.setdefault(key, len(states)), shared

    start, first = state_of(0, len(order), 0)
    edges, finals = [], np.full(len(states), -1, np.int32)
    for (final, leaving), state in states.items():
        if final is not None:
            finals[state] = outputs.setdefault(final, len(outputs))
        edges += [(state << 8 | label, target, outputs.setdefault(ids, len(outputs))) for label, target, ids in leaving]
    keys, targets, given = np.array(sorted(edges), np.int32).reshape(-1, 3).T
    head = outputs.setdefault(first, len(outputs))
    bounds = np.cumsum([0] + [len(ids) for ids in outputs])
    pool = [i for ids in outputs for i in ids]
    parts = [np.asarray(p, np.int32) for p in ([start, head], keys, targets, given, finals, bounds, pool)]
    return np.concatenate([np.array([len(p) for p in parts], np.int32), *parts])


class Lexicon:
    """A compiled lexicon, from an array or from the file it was written to."""

    def __init__(self, source: np.ndarray | str):
        data = np.memmap(source, np.int32, "r") if isinstance(source, str) else source
        cuts = 7 + np.cumsum(data[:7])
        (self.start, self.head), self.keys, self.targets, self.given, self.finals, self.bounds, self.pool = (
            data[end - size:end] for end, size in zip(cuts, data[:7]))

    def look_up(self, words: list[bytes]) -> list[tuple[int, ...] | None]:
        """The ids of each word, None for those that the lexicon lacks. All words advance together, a byte at a time."""
        lengths = np.array([len(w) for w in words], np.int64)
        text = np.frombuffer(b"".join(words), np.uint8)
        begin = np.cumsum(lengths) - lengths
        state = np.full(len(words), self.start, np.int64)
        alive = np.flatnonzero((lengths <= LONGEST_WORD) & (len(self.keys) > 0))
        known = np.zeros(len(words), bool)
        gave_word, gave = [np.arange(len(words))], [np.full(len(words), self.head, np.int64)]
        for depth in range(LONGEST_WORD + 1):
            ended = alive[lengths[alive] == depth]
            final = self.finals[state[ended]]
            known[ended] = final >= 0
            gave_word.append(ended[final >= 0])
            gave.append(final[final >= 0])
            alive = alive[lengths[alive] > depth]
            if not len(alive):
                break
            key = state[alive] << 8 | text[begin[alive] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            alive, at = alive[found], at[found]
            state[alive] = self.targets[at]
            gave_word.append(alive)
            gave.append(self.given[at])
        of_word, given = np.concatenate(gave_word), np.concatenate(gave).astype(np.int64)
        keep = (given > 0) & known[of_word]
        order = np.argsort(of_word[keep], kind="stable")
        of_word, given = of_word[keep][order], given[keep][order]
        sizes = (self.bounds[given + 1] - self.bounds[given]).astype(np.int64)
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = self.pool[np.repeat(self.bounds[given], sizes) + inside].tolist()
        ends = np.cumsum(np.bincount(of_word, sizes, len(words)).astype(np.int64)).tolist()
        return [tuple(ids[a:b]) if ok else None for a, b, ok in zip([0, *ends], ends, known.tolist())]
