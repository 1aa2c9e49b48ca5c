"""Order of many strings with long common prefixes, by deep-shallow sorting.

Most suffixes of natural text differ within a few bytes: multikey sorting on machine words orders them down to a
shallow depth.  The groups that still agree there, typically copied passages, are ordered by blind tries, which
look only at the bytes where strings branch and read one string in full for every insertion.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 24


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes in which two strings agree."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:  # they agree in the first ``low`` bytes and not in the first ``high``
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def blind_trie_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Sorted order of ``strings``, and the common prefix of each with the one before it (0 for the first).

    A node is ``[depth, children by byte]``, a leaf a list of the numbers of equal strings.  A string that ends at a
    branch goes by -1 there.
    """
    key = lambda s, depth: s[depth] if depth < len(s) else -1
    root: list = [0, {}]
    for number, s in enumerate(strings):
        node = root
        while isinstance(node[-1], dict):
            children = node[1]
            if not children:
                break
            node = children.get(key(s, node[0])) or next(iter(children.values()))
        if node is root:
            root[1][key(s, 0)] = [number]
            continue
        other = strings[node[0]]
        if s == other:
            node.append(number)
            continue
        depth, node = common_prefix(s, other), root
        while True:
            if node[0] == depth:
                node[1][key(s, depth)] = [number]
                break
            below = node[1][key(s, node[0])]
            if not isinstance(below[-1], dict) or below[0] > depth:
                node[1][key(s, node[0])] = [depth, {key(other, depth): below, key(s, depth): [number]}]
                break
            node = below
    order: list[int] = []
    shared: list[int] = []
    stack: list[tuple[list, int]] = [(root, 0)]
    while stack:
        node, before = stack.pop()
        if isinstance(node[-1], dict):
            children = [node[1][k] for k in sorted(node[1], reverse=True)]
            stack += [(child, node[0]) for child in children[:-1]] + [(child, before) for child in children[-1:]]
        else:
            order += node
            shared += [before] + [len(strings[node[0]])] * (len(node) - 1)
    return order, shared


def deep_shallow_order(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of ``strings`` and common prefixes with the predecessor; below ``SHALLOW`` bytes these count as 0.

    Strings that end within the shallow depth are ordered as if padded with zero bytes.
    """
    heads = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), ">u8").reshape(len(strings), -1)
    order = np.lexsort(heads.T[::-1])
    shared = np.zeros(len(strings), np.int64)
    differ = np.any(heads[order][1:] != heads[order][:-1], axis=1)
    edges = np.concatenate([[0], np.flatnonzero(differ) + 1, [len(strings)]])
    deep = np.flatnonzero(np.diff(edges) > 1)
    for at, end in zip(edges[deep].tolist(), edges[deep + 1].tolist(), strict=True):
        group = order[at:end]
        inner, common = blind_trie_order([strings[k] for k in group])
        order[at:end] = group[inner]
        shared[at + 1 : end] = common[1:]
    return order, shared
