"""Front coding and multiway merging of sorted byte strings.

The merge uses the LCP loser tree of Bingmann et al., "Engineering Parallel String Sorting". Each
candidate tracks the length of its longest common prefix (LCP) with the last winner. The candidate
with the longer LCP wins without a string comparison; on a tie, only the bytes after the common
prefix are compared.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any


def common_prefix(first: bytes, second: bytes, start: int = 0) -> int:
    """Return the length of the common prefix, assuming the first ``start`` bytes match."""
    end = min(len(first), len(second))
    difference = int.from_bytes(first[start:end]) ^ int.from_bytes(second[start:end])
    return end - (difference.bit_length() + 7) // 8


def front_code(sorted_strings: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Encode each string as its LCP length with the previous string and the remaining suffix."""
    previous = b""
    for string in sorted_strings:
        lcp = common_prefix(previous, string)
        yield lcp, string[lcp:]
        previous = string


def merge_runs(
    runs: Sequence[Iterable[tuple[int, bytes, Any]]],
) -> Iterator[tuple[int, bytes, Any]]:
    """Merge front-coded runs of ``(lcp, suffix, item)`` into ``(lcp, full string, item)``."""
    iterators = [iter(run) for run in runs]
    num_runs = len(iterators)
    sentinel = (-1, b"", None)
    if not num_runs:
        return
    # An exhausted run has an LCP of -1, so it loses to every active run.
    lcps, heads, items = map(
        list, zip(*(next(iterator, sentinel) for iterator in iterators))
    )

    def break_tie(left: int, right: int) -> tuple[int, int]:
        """Return ``(winner, loser)`` for equal LCPs and recompute the loser's LCP with the winner."""
        if lcps[left] >= 0:
            lcp = common_prefix(heads[left], heads[right], lcps[left])
            if heads[right][lcp : lcp + 1] < heads[left][lcp : lcp + 1]:
                left, right = right, left
            lcps[right] = lcp
        return left, right

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        pair = sorted(
            winners[2 * node : 2 * node + 2], key=lcps.__getitem__, reverse=True
        )
        winners[node], losers[node] = (
            break_tie(*pair) if lcps[pair[0]] == lcps[pair[1]] else pair
        )

    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], heads[winner], items[winner]
        lcps[winner], suffix, items[winner] = next(iterators[winner], sentinel)
        heads[winner] = heads[winner][: lcps[winner]] + suffix
        node = num_runs + winner
        while node := node // 2:
            challenger = losers[node]
            if lcps[challenger] > lcps[winner]:
                winner, losers[node] = challenger, winner
            elif lcps[challenger] == lcps[winner]:
                winner, losers[node] = break_tie(winner, challenger)
