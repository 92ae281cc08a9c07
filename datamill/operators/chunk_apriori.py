"""Apriori inside one chunk of baskets, for SON's first pass.

Runs inside a Spark task on one bounded chunk: each frequent item gets a
packed bitset over the chunk's baskets, an itemset's bitset is the AND of two
of its subsets', and support is a population count. Only the itemsets frequent
in the chunk leave the task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np


def chunk_frequent_itemsets(
    baskets: Sequence[Iterable[str]], threshold: int, max_size: int | None = None
) -> list[tuple[str, ...]]:
    """Every itemset contained in at least ``threshold`` of ``baskets`` (items sorted)."""
    baskets = [sorted(set(b)) for b in baskets]
    n = len(baskets)
    threshold = max(1, int(threshold))
    counts = Counter(item for b in baskets for item in b)
    items = sorted(i for i, c in counts.items() if c >= threshold)
    if not items:
        return []
    index = {item: k for k, item in enumerate(items)}
    # Packed bitsets built directly (items x ceil(n/8) bytes), never a dense items x baskets matrix.
    rows, cols = [], []
    for row, basket in enumerate(baskets):
        for i in basket:
            k = index.get(i)
            if k is not None:
                rows.append(k)
                cols.append(row)
    bits = np.zeros((len(items), (n + 7) // 8), dtype=np.uint8)
    if rows:
        r = np.asarray(rows, dtype=np.int64)
        c = np.asarray(cols, dtype=np.int64)
        np.bitwise_or.at(bits, (r, c >> 3), (np.uint8(128) >> (c & 7).astype(np.uint8)))
    level: dict[tuple[int, ...], np.ndarray] = {(k,): bits[k] for k in range(len(items))}
    found = list(level)
    size = 1
    while level and (max_size is None or size < max_size):
        by_prefix: dict[tuple[int, ...], list[int]] = defaultdict(list)
        for itemset in level:
            by_prefix[itemset[:-1]].append(itemset[-1])
        nxt: dict[tuple[int, ...], np.ndarray] = {}
        for prefix, lasts in by_prefix.items():
            lasts.sort()
            for x in range(len(lasts)):
                for y in range(x + 1, len(lasts)):
                    cand = prefix + (lasts[x], lasts[y])
                    if any(cand[:d] + cand[d + 1:] not in level for d in range(len(cand) - 2)):
                        continue
                    joint = level[prefix + (lasts[x],)] & level[prefix + (lasts[y],)]
                    if int(np.bitwise_count(joint).sum()) >= threshold:
                        nxt[cand] = joint
        level = nxt
        found.extend(level)
        size += 1
    return [tuple(items[k] for k in itemset) for itemset in found]
