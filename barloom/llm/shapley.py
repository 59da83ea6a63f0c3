"""Exact Shapley values computed by constrained least squares.

Among additive attributions that sum to the grand coalition's worth, the Shapley values minimize the
squared error over the other coalitions, weighted by the Shapley kernel (Charnes et al., 1988;
Lundberg and Lee, 2017). All coalitions are enumerated and the normal equations are solved in
rational arithmetic, so there is no sampling or rounding error.

A coalition is a bitmask of players. A game is a sequence of coalition worths indexed by bitmask.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction


def kernel_weight(n_players: int, size: int) -> Fraction:
    """Return the Shapley kernel weight for a coalition size, where ``0 < size < n_players``."""
    return Fraction(
        n_players - 1, math.comb(n_players, size) * size * (n_players - size)
    )


def build_normal_equations(worths: Sequence[int]) -> list[list[Fraction]]:
    """Build the augmented matrix for the attributions and the constraint's Lagrange multiplier."""
    n_players = len(worths).bit_length() - 1
    if n_players < 1 or len(worths) != 1 << n_players:
        raise ValueError(
            "a game needs a worth for every coalition of at least one player"
        )
    rows = [
        [*[Fraction(0)] * n_players, Fraction(1), Fraction(0)] for _ in range(n_players)
    ]
    for coalition in range(1, len(worths) - 1):
        members = [player for player in range(n_players) if coalition >> player & 1]
        weight = kernel_weight(n_players, len(members))
        for player in members:
            rows[player][-1] += weight * (worths[coalition] - worths[0])
            for other in members:
                rows[player][other] += weight
    efficiency_row = [
        *[Fraction(1)] * n_players,
        Fraction(0),
        Fraction(worths[-1] - worths[0]),
    ]
    return [*rows, efficiency_row]


def solve(augmented: Sequence[Sequence[Fraction]]) -> list[Fraction]:
    """Solve a nonsingular linear system by Gauss-Jordan elimination."""
    rows = [list(row) for row in augmented]
    for column in range(len(rows)):
        pivot_index = next(i for i in range(column, len(rows)) if rows[i][column])
        pivot_row = [value / rows[pivot_index][column] for value in rows[pivot_index]]
        rows[pivot_index] = rows[column]
        rows = [
            [a - row[column] * b for a, b in zip(row, pivot_row, strict=True)]
            for row in rows
        ]
        rows[column] = pivot_row
    return [row[-1] for row in rows]


def shapley_values(worths: Sequence[int]) -> list[Fraction]:
    """Return each player's mean marginal contribution over all player orderings."""
    return solve(build_normal_equations(worths))[:-1]
