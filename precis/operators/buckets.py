"""Padded lengths that waste the least padding."""

from __future__ import annotations


def least_padding(rows_by_length: dict[int, int], most: int) -> tuple[int, ...]:
    """At most ``most`` of the given lengths such that padding every row to the next one costs least.

    Of equally good choices, the one whose lengths are least, compared from the first on.
    """
    lengths = sorted(rows_by_length)
    upto = [0]
    for length in lengths:
        upto.append(upto[-1] + rows_by_length[length])
    # After k rounds: for each length, the best choice of k lengths that ends with it.
    best: list[tuple[int, tuple[int, ...]] | None] = [(upto[i + 1] * length, (length,)) for i, length in enumerate(lengths)]
    found = best[-1:]
    for _ in range(min(most, len(lengths)) - 1):
        best = [min(((before[0] + (upto[i + 1] - upto[j + 1]) * length, (*before[1], length))
                     for j, before in enumerate(best[:i]) if before), default=None) for i, length in enumerate(lengths)]
        found.append(best[-1])
    return min(choice for choice in found if choice)[1] if lengths else ()
