"""The heaviest set of items of which no two exclude each other, exactly."""

from __future__ import annotations

from functools import cache


def heaviest_set(weights: list[int], excluded: list[set[int]]) -> list[int]:
    """Positions of the items to keep, ascending: those with the greatest total weight such that no item
    is in another's ``excluded`` set (which is symmetric). Weights are positive.

    Of sets with equal totals the one whose list of positions comes first wins. Items that exclude each
    other, directly or through others, are solved on their own, and each search branches on the item
    that excludes most, so the work grows with how entangled the items are, not with their number."""
    size = len(weights)
    # Below the weight, one bit per item breaks ties in favour of the first position that differs.
    values = [(w << size) + (1 << (size - 1 - i)) for i, w in enumerate(weights)]
    rivals = [sum(1 << j for j in excluded[i]) for i in range(size)]

    def members(items: int) -> list[int]:
        return [i for i in range(items.bit_length()) if items >> i & 1]

    def linked(items: int) -> int:
        """The items reachable from the lowest one."""
        found = todo = items & -items
        while todo:
            near = rivals[(todo & -todo).bit_length() - 1] & items & ~found
            found |= near
            todo = (todo & (todo - 1)) | near
        return found

    @cache
    def best(items: int) -> tuple[int, int]:
        """Value and members of the best set among ``items``."""
        total = kept = 0
        while items:
            group = linked(items)
            items &= ~group
            busiest = max(members(group), key=lambda i: (rivals[i] & group).bit_count())
            value, chosen = values[busiest], 1 << busiest
            if group != chosen:
                more, others = best(group & ~rivals[busiest] & ~chosen)
                value, chosen = max((value + more, chosen | others), best(group & ~chosen))
            total, kept = total + value, kept | chosen
        return total, kept

    return members(best((1 << size) - 1)[1])
