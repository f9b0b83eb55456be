"""Planning which lengths share a sequence, by linear grouping.

Works on the number of pieces of each length, so its size follows the sequence length and not the
corpus. Large lengths are put in groups of equal cardinality and rounded up to each group's
longest; configurations are then found for those few sizes, the real lengths take their places, and
small lengths fill the room that is left, each in the tightest gap that holds it.
"""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

#: Lengths above this share of a sequence count as large.
LARGE_SHARE = 1 / 8
GROUPS = 1000


class Slot(NamedTuple):
    """Pieces ``first_rank`` to ``last_rank`` of ``length`` lie at ``offset`` of sequences ``sequence`` and on."""

    length: int
    first_rank: int
    last_rank: int
    sequence: int
    offset: int


class Stack(NamedTuple):
    """``count`` sequences that hold the same ``lengths``."""

    count: int
    lengths: tuple[int, ...]


def linear_groups(counts: dict[int, int], groups: int = GROUPS) -> list[deque[list[int]]]:
    """``[length, count]`` runs in groups of equal cardinality, longest first in and across groups."""
    share = -(-sum(counts.values()) // groups) or 1
    found: list[deque[list[int]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                found.append(deque())
                room = share
            part = min(left, room)
            found[-1].append([length, part])
            left, room = left - part, room - part
    return found


def fullest(sizes: list[int], left: list[int], room: int) -> dict[int, int]:
    """How many of each size, at most ``left``, fill ``room`` best."""
    reach, before = 1, []
    mask = (1 << (room + 1)) - 1
    for size, count in zip(sizes, left, strict=True):
        before.append(reach)
        for _ in range(min(count, room // size)):
            wider = (reach | reach << size) & mask
            if wider == reach:
                break
            reach = wider
        if reach >> room:
            break
    at, chosen = reach.bit_length() - 1, {}
    for i in range(len(before) - 1, -1, -1):
        while not before[i] >> at & 1:
            chosen[i] = chosen.get(i, 0) + 1
            at -= sizes[i]
    return chosen


def configurations(groups: list[deque[list[int]]], capacity: int) -> list[tuple[int, list[int]]]:
    """``(times, groups of its places)``: each starts from the largest size left and fills up the rest."""
    sizes = [group[0][0] for group in groups]
    left = [sum(count for _, count in group) for group in groups]
    found = []
    for i in range(len(sizes)):
        while left[i]:
            left[i] -= 1
            places = fullest(sizes[i:], left[i:], capacity - sizes[i])
            left[i] += 1
            need = {i + j: n for j, n in places.items()}
            need[i] = need.get(i, 0) + 1
            times = min(left[j] // n for j, n in need.items())
            for j, n in need.items():
                left[j] -= times * n
            found.append((times, [j for j, n in need.items() for _ in range(n)]))
    return found


def substituted(groups: list[deque[list[int]]], found: list[tuple[int, list[int]]]) -> list[Stack]:
    """The configurations with real lengths in the places of the rounded ones."""
    stacks = []
    for times, places in found:
        taken = []
        for group in places:
            need, runs = times, []
            while need:
                run = groups[group][0]
                part = min(need, run[1])
                runs.append([run[0], part])
                run[1] -= part
                need -= part
                if not run[1]:
                    groups[group].popleft()
            taken.append(runs)
        while taken[0]:
            part = min(runs[0][1] for runs in taken)
            stacks.append(Stack(part, tuple(runs[0][0] for runs in taken)))
            for runs in taken:
                runs[0][1] -= part
                if not runs[0][1]:
                    runs.pop(0)
    return stacks


def best_fit(stacks: list[Stack], small: dict[int, int], capacity: int) -> list[Stack]:
    """Adds the ``small`` lengths, longest first, each to the sequences with the least room that holds it."""
    by_room: dict[int, list[Stack]] = {}
    for stack in stacks:
        by_room.setdefault(capacity - sum(stack.lengths), []).append(stack)
    for length in sorted(small, reverse=True):
        left = small[length]
        while left:
            room = min((r for r, held in by_room.items() if r >= length and held), default=None)
            stack = by_room[room].pop() if room is not None else Stack(left, ())
            room = capacity if room is None else room
            each = min(room // length, left)
            times = min(stack.count, left // each)
            if times < stack.count and stack.lengths:
                by_room[room].append(Stack(stack.count - times, stack.lengths))
            by_room.setdefault(room - each * length, []).append(Stack(times, stack.lengths + (length,) * each))
            left -= each * times
    return [stack for held in by_room.values() for stack in held]


def packing_plan(counts: dict[int, int], capacity: int) -> list[Slot]:
    """A slot for every piece, given how many pieces there are of each length up to ``capacity``."""
    large = {length: n for length, n in counts.items() if length > capacity * LARGE_SHARE}
    groups = linear_groups(large)
    stacks = substituted(groups, configurations(groups, capacity))
    stacks = best_fit(stacks, {length: n for length, n in counts.items() if length not in large}, capacity)
    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for count, lengths in stacks:
        offset = 0
        for length in lengths:
            slots.append(Slot(length, used[length], used[length] + count - 1, sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return slots
