"""Front coding for shuffling sorted suffix runs, and a k-way merge that reuses common prefixes.

The merge uses the longest common prefix (LCP) loser tree of Bingmann, Eberle and Sanders,
"Engineering Parallel String Sorting" (2017).
"""

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np

# (string, LCP length with the previous string, payload)
Entry = tuple[bytes, int, Any]
_EXHAUSTED: Entry = (b"", -1, None)


def common_prefix_length(a: bytes, b: bytes, known_lcp: int = 0) -> int:
    """Return the LCP length of two equal-length strings, skipping the first ``known_lcp`` bytes."""
    difference = int.from_bytes(a[known_lcp:]) ^ int.from_bytes(b[known_lcp:])
    return len(a) - (difference.bit_length() + 7) // 8


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row of a byte matrix with the previous row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    differs[1:, :-1] = strings[1:] != strings[:-1]
    return differs.argmax(axis=1)


def front_code(strings: np.ndarray) -> tuple[bytes, bytes]:
    """Encode each row as its LCP length with the previous row, plus its remaining bytes.

    Rows must be shorter than 256 bytes.
    """
    lcp = compute_lcp_array(strings).astype(np.uint8)
    is_tail = np.arange(strings.shape[1], dtype=np.uint8) >= lcp[:, None]
    return lcp.tobytes(), strings[is_tail].tobytes()


def front_decode(
    shared: bytes, tails: bytes, width: int, first: int = 0
) -> Iterator[Entry]:
    """Decode ``front_code`` output into entries whose payload is their index from ``first``."""
    offset, string = 0, b""
    for index, lcp in enumerate(shared, first):
        string = string[:lcp] + tails[offset : (offset := offset + width - lcp)]
        yield string, lcp, index


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into one, yielding entries with their LCP lengths in the merged order.

    Each tree node stores the loser of its match and the loser's LCP with the winner. On the path
    from the last output string to the root, both contenders' LCPs are relative to that string. The
    longer LCP wins without a string comparison, and ties are compared only from that offset on.
    """
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, _EXHAUSTED) for run in runs] + [_EXHAUSTED] * (
        n_leaves - len(runs)
    )
    losers: list[int | None] = [None] * n_leaves
    loser_lcps = [0] * n_leaves

    def replay_matches(run: int) -> tuple[int, int]:
        lcp, node = heads[run][1], (n_leaves + run) >> 1
        while node:
            opponent = losers[node]
            opponent_lcp = loser_lcps[node]
            if opponent is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if opponent_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    opponent,
                    opponent_lcp,
                )
            elif opponent_lcp == lcp >= 0:
                key = heads[run][0]
                opponent_key = heads[opponent][0]
                loser_lcps[node] = mismatch = common_prefix_length(
                    key, opponent_key, lcp
                )
                if opponent_key[mismatch : mismatch + 1] < key[mismatch : mismatch + 1]:
                    losers[node], run = run, opponent
            node >>= 1
        return run, lcp

    # Build the tree. A run stops at the first empty node, so only the last replay passes the root.
    for leaf in range(n_leaves):
        winner, lcp = replay_matches(leaf)
    while lcp >= 0:
        yield heads[winner][0], lcp, heads[winner][2]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        winner, lcp = replay_matches(winner)
