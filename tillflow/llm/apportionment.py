"""Weighted apportionment with per-party caps, using exact rational arithmetic."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction

_HALF = Fraction(1, 2)


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over a cap to the other parties."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    parties = (party for party, weight in enumerate(weights) if weight)
    for party in sorted(
        parties, key=lambda party: Fraction(caps[party]) / weights[party]
    ):
        shares[party] = min(
            Fraction(caps[party]), Fraction(total) * weights[party] / remaining_weight
        )
        total -= shares[party]
        remaining_weight -= weights[party]
    return shares


def sainte_lague(
    seats: int, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[int]:
    """Allocate each seat to the party with the highest ``weight / (2 * allocated + 1)`` that is below its cap.

    Ties go to the lowest index. The rounded shares of any smaller total are an intermediate state of
    the algorithm, so starting from them takes O(parties) iterations rather than O(seats).
    """
    initial_seats = max(seats - _HALF * len(weights), 0)
    allocated = [
        math.floor(share + _HALF)
        for share in allocate_capped_shares(initial_seats, weights, caps)
    ]

    def make_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(weights[party]) / (2 * allocated[party] + 1), party

    heap = [
        make_entry(party)
        for party, weight in enumerate(weights)
        if weight and allocated[party] < caps[party]
    ]
    heapq.heapify(heap)
    remaining_seats = seats - sum(allocated)
    while remaining_seats and heap:
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        remaining_seats -= 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, make_entry(party))
    return allocated
