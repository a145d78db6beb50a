"""The search that packs one group of lengths inside a task.

Follows Korf, "A New Algorithm for Optimal Bin Packing" (2002). Sets of sums are kept as the bits
of an integer.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator

Bin = list[int]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each size, largest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    rooms: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        place = bisect_left(rooms, (size, 0))
        if place == len(rooms):
            rooms.append((capacity, len(bins)))
            bins.append([])
        room, number = rooms.pop(place)
        bins[number].append(size)
        insort(rooms, (room - size, number))
    return bins


def bin_count_lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """A lower bound that counts as waste the room beside large sizes which nothing can fill."""
    ordered = sorted(sizes)
    small, waste, spare = 0, 0, 0
    for large in reversed(ordered[bisect_right(ordered, capacity // 2) :]):
        room = capacity - large
        while ordered[small] <= room:
            spare += ordered[small]
            small += 1
        waste += max(0, room - spare)
        spare = max(0, spare - room)
    return -(-(sum(ordered) + waste) // capacity)


class _SearchState:
    """The sizes that are in no bin yet, and the steps that the search may still take."""

    def __init__(self, sizes: Iterable[int], steps: int) -> None:
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)
        self.steps = steps

    def take(self, sizes: Bin) -> None:
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, sizes: Bin) -> None:
        for size in sizes:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1

    def completions(self, capacity: int, most_waste: int) -> Iterator[Bin]:
        """The undominated bins around the largest size, fullest first.

        Each bin's sizes count as taken until the next one is asked for.
        """
        largest = self.sizes[-1]
        room = capacity - largest
        self.take([largest])
        sums = self._reachable_sums(room)
        for waste in range(min(room, most_waste) + 1):
            for filling in self._fillings(room - waste, sums):
                self.take(filling)
                if not self._dominates(filling, waste):
                    yield [largest, *filling]
                self.put_back(filling)
        self.put_back([largest])

    def _reachable_sums(self, room: int) -> list[int]:
        """Entry n holds the sums of the n smallest sizes; the last also stands for any more."""
        every_sum = (2 << room) - 1
        sums = [1]
        for size in self.sizes:
            reached = sums[-1]
            if reached >> size == every_sum >> size:
                break
            for _ in range(min(self.counts[size], room // size)):
                reached |= reached << size & every_sum
            sums.append(sums[-1] if reached == sums[-1] else reached)
        self.steps -= len(sums)
        return sums

    def _fillings(self, total: int, sums: list[int]) -> Iterator[Bin]:
        """Every choice of sizes with this total, those with larger sizes first."""

        def extended(
            chosen: Bin, missing: int, below: int
        ) -> Iterator[tuple[Bin, int, int]]:
            for place in reversed(range(min(below, bisect_right(self.sizes, missing)))):
                self.steps -= 1
                if not sums[min(place + 1, len(sums) - 1)] >> missing & 1:
                    return
                size = self.sizes[place]
                smaller_sums = sums[min(place, len(sums) - 1)]
                for copies in range(min(self.counts[size], missing // size), 0, -1):
                    if smaller_sums >> (missing - copies * size) & 1:
                        yield chosen + [size] * copies, missing - copies * size, place

        if not sums[-1] >> total & 1:
            return
        open_choices = [iter([([], total, len(self.sizes))])]
        while open_choices and self.steps > 0:
            choice = next(open_choices[-1], None)
            if choice is None:
                open_choices.pop()
            elif choice[1]:
                open_choices.append(extended(*choice))
            else:
                yield choice[0]

    def _dominates(self, filling: Bin, waste: int) -> bool:
        """Whether one unpacked size could join the filling, or replace a part that is no larger."""
        singles, of_several = {0}, set()
        for size in filling:
            of_several |= {size + other for other in singles | of_several if other}
            singles.add(size)
            self.steps -= 1 + len(of_several) // 8
        ranges = [(size + 1, size + waste) for size in singles]
        ranges += [(total, total + waste) for total in of_several]
        return any(
            bisect_left(self.sizes, lo) < bisect_right(self.sizes, hi)
            for lo, hi in ranges
        )


def pack_with_bin_completion(
    sizes: list[int], capacity: int, max_steps: int
) -> list[Bin]:
    """Pack positive sizes into the fewest bins that a search of ``max_steps`` steps finds.

    Best fit gives the first incumbent. The search then fills one bin at a time, and leaves a branch
    once it has wasted more than a better packing could. If it ends early, the result is optimal.
    """
    best, fewest = best_fit_decreasing(sizes, capacity), bin_count_lower_bound(
        sizes, capacity
    )
    unpacked = _SearchState(sizes, max_steps)
    total = sum(sizes)

    def affordable_waste() -> int:
        return (len(best) - 1) * capacity - total

    filled: list[Bin] = []
    branches = [(unpacked.completions(capacity, affordable_waste()), 0)]
    while branches and len(best) > fewest and unpacked.steps > 0:
        completions, wasted = branches[-1]
        completion = next(completions, None)
        if completion is None:
            branches.pop()
            continue
        wasted += capacity - sum(completion)
        if wasted > affordable_waste():
            continue
        filled[len(branches) - 1 :] = [completion]
        if unpacked.sizes:
            branches.append(
                (unpacked.completions(capacity, affordable_waste() - wasted), wasted)
            )
        else:
            best = filled.copy()
    return best
