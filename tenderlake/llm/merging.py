"""Sorted runs of byte strings, front-coded for exchange and merged without comparing known prefixes."""

from __future__ import annotations

from collections.abc import Iterator

#: A string, how many bytes it shares with the string before it, and what belongs to it.
Entry = tuple[bytes, int, object]


def common(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, which agree in the first ``start`` bytes."""
    end = min(len(a), len(b))
    while start < end:
        x, y = a[start : start + 64], b[start : start + 64]
        if x != y:
            n = min(len(x), len(y))
            differ = int.from_bytes(x[:n], "little") ^ int.from_bytes(y[:n], "little")
            return start + (((differ & -differ).bit_length() - 1) // 8 if differ else n)
        start += 64
    return end


def front_coded(strings: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Of sorted strings: bytes shared with the one before, all other bytes in a row, and how many each has."""
    shared, rest, before = [], [], b""
    for s in strings:
        n = common(before, s)
        shared.append(n)
        rest.append(s[n:])
        before = s
    return shared, b"".join(rest), [len(r) for r in rest]


def decoded(shared: list[int], rest: bytes, lengths: list[int], owned: list) -> Iterator[Entry]:
    """The entries of a front-coded run."""
    before, at = b"", 0
    for n, length, own in zip(shared, lengths, owned, strict=True):
        before = before[:n] + rest[at : at + length]
        at += length
        yield before, n, own


def merge(runs: list[Iterator[Entry]]) -> Iterator[Entry]:
    """All entries in order, by a tree of losers.

    A node keeps the loser of its match and the prefix that it shares with the
    winner. Of two strings, the one that shares more with the last winner is
    smaller; only where both share the same is there anything to compare, and
    only beyond that prefix.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    ended = (None, 0, None)
    heads = [next(r, ended) for r in runs] + [ended] * (width - len(runs))
    shares = [0] * width
    losers = [-1] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser) of two runs, both of which share ``shares`` with the last winner."""
        x, y = heads[a][0], heads[b][0]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        n = common(x, y, shares[a])
        first, second = (a, b) if x[n : n + 1] <= y[n : n + 1] else (b, a)
        shares[second] = n
        return first, second

    level = list(range(width))
    while len(level) > 1:
        played = [play(a, b) for a, b in zip(level[::2], level[1::2], strict=True)]
        for i, (_, loser) in enumerate(played):
            losers[len(played) + i] = loser
        level = [winner for winner, _ in played]
    best = level[0]
    while heads[best][0] is not None:
        yield heads[best][0], shares[best], heads[best][2]
        heads[best] = next(runs[best], ended)
        shares[best] = heads[best][1]
        node = (best + width) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
