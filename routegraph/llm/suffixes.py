"""Sorting byte strings by a shallow radix pass and blind tries."""

from __future__ import annotations

import numpy as np


def eight_bytes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Eight bytes from each start as one big-endian number."""
    return np.lib.stride_tricks.sliding_window_view(data, 8)[starts].copy().view(">u8")[:, 0].astype(np.uint64)


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int, shallow: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Which of the strings ``data[start : start + length]`` occur more than once.

    Deep-shallow sorting: the strings are ordered by their first ``shallow`` bytes,
    eight at a time.  Groups that agree so far go into blind tries, all at once and
    level by level: each string is set against its group's first one, and those that
    leave it at the same place with the same byte form the next level's groups.

    Returns places in ``starts``, sorted by string, and a class number for each;
    strings that occur once are left out.
    """
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for depth in range(0, shallow, 8):
        words = eight_bytes(data, starts[order] + depth)
        by = np.lexsort((words, group)) if depth else np.argsort(words, kind="stable")
        order, words, group = order[by], words[by], group[by]
        new = np.ones(len(order), bool)
        new[1:] = (words[1:] != words[:-1]) | (group[1:] != group[:-1])
        again = ~new | np.append(~new[1:], False)
        group = np.cumsum(new)[again]
        order = order[again]
    members, classes, count = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    rest = np.lib.stride_tricks.sliding_window_view(data, length - shallow) if len(order) else None
    while len(order):
        new = np.ones(len(order), bool)
        new[1:] = group[1:] != group[:-1]
        number = np.cumsum(new) - 1
        leader = order[new][number]
        place = np.full(len(order), -1)
        byte = np.zeros(len(order), np.int64)
        for first in range(0, len(order), 200_000):
            part = slice(first, first + 200_000)
            own = rest[starts[order[part]] + shallow]
            differs = own != rest[starts[leader[part]] + shallow]
            at = differs.argmax(axis=1)
            apart = differs[np.arange(len(at)), at]
            place[part] = np.where(apart, at, -1)
            byte[part] = own[np.arange(len(at)), at]
        same = place < 0
        several = np.bincount(number[same])[number] > 1
        members.append(order[same & several])
        classes.append(number[same & several] + count)
        count += int(number[-1]) + 1
        order, key = order[~same], ((number * length + place) * 256 + byte)[~same]
        by = np.argsort(key, kind="stable")
        order, key = order[by], key[by]
        _, group, size = np.unique(key, return_inverse=True, return_counts=True)
        order, group = order[size[group] > 1], group[size[group] > 1]
    return np.concatenate(members), np.concatenate(classes)
