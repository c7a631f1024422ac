"""Plain-Python answers that the operators are compared with."""

from __future__ import annotations

import re


def components(ids, linked) -> dict:
    """Smallest id reachable from each id over the pairs for which ``linked`` holds."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, i in enumerate(ids):
        for j in ids[:n]:
            a, b = find(i), find(j)
            if a != b and linked(i, j):
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingle_set(text: str | None, k: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def similar(a: set, b: set, percent: int = 80) -> bool:
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)
