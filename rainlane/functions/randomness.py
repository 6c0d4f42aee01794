"""Deterministic random columns derived from a seed and a row key.

Spark's ``rand`` depends on partitioning and row order, so a retried task can produce different
values. Hashing the key gives the same values in every run, on any cluster.
"""

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainlane.functions.names import quoted

DEFAULT_SEED = 42


@dataclass(frozen=True)
class RowRandomizer:
    """Deterministic random value generator for rows identified by the ``keys`` columns.

    Each draw is salted with a label. Draws with different labels are independent; reusing a
    label reproduces the draw. Rows with equal keys get identical values.
    """

    keys: Sequence[str]
    seed: int = DEFAULT_SEED

    def bits(self, label: str) -> Column:
        """Return 64 random bits as a signed bigint."""
        return F.expr(self._bits_sql(label))

    def uniform(self, label: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from ``[low, high)``."""
        return F.expr(f"{float(low)}D + {float(high - low)}D * {self._unit_sql(label)}")

    def chance(self, label: str, probability: float) -> Column:
        """Return true with the given probability (a Bernoulli trial)."""
        return F.expr(f"{self._unit_sql(label)} < {float(probability)}D")

    def integer(self, label: str, low: int, high: int) -> Column:
        """Sample a bigint uniformly from ``low`` to ``high``, inclusive."""
        return F.expr(f"{low}L + pmod({self._bits_sql(label)}, {high - low + 1}L)")

    def choice(self, label: str, options: Sequence[Any]) -> Column:
        """Sample uniformly from the literal values in ``options``."""
        return F.get(
            F.lit(list(options)), self.integer(label, 0, len(options) - 1).cast("int")
        )

    def weighted(self, label: str, options: Sequence[tuple[Any, float]]) -> Column:
        """Sample from ``(value, weight)`` pairs. Only the selected value is evaluated."""
        cum_weights = list(accumulate(weight for _, weight in options))
        draw = self.uniform(label, 0, cum_weights[-1])
        case_expr = F.when(draw < cum_weights[0], options[0][0])
        for (value, _), threshold in zip(options[1:-1], cum_weights[1:-1], strict=True):
            case_expr = case_expr.when(draw < threshold, value)
        return case_expr.otherwise(options[-1][0])

    def exponential(self, label: str, mean: float) -> Column:
        """Sample from an exponential distribution using the inverse CDF."""
        return F.expr(f"{-float(mean)}D * log1p(-{self._unit_sql(label)})")

    def gamma(self, label: str, shape: int, scale: float) -> Column:
        """Sample from a gamma distribution with integer ``shape`` by summing exponentials."""
        first, *rest = (
            self.exponential(f"{label}/{term}", scale) for term in range(shape)
        )
        return sum(rest, first)

    def normal(
        self, label: str, mean: Column | float, stddev: Column | float
    ) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(self.exponential(f"{label}/radius", 2))
        angle = self.uniform(f"{label}/angle", 0, math.tau)
        return radius * F.cos(angle) * stddev + mean

    def poisson(self, label: str, mean: float) -> Column:
        """Sample from a Poisson distribution using Walker's alias method.

        This takes two array lookups per row, regardless of the mean.
        """
        half_width = math.ceil(9 * math.sqrt(mean)) + 12
        support = range(
            max(0, math.floor(mean) - half_width), math.ceil(mean) + half_width
        )
        weights = {
            k: math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in support
        }
        accept_probs, aliases = _build_alias_table(weights)
        candidate = self.integer(f"{label}/slot", support[0], support[-1])
        index = (candidate - support[0]).cast("int")
        prob_array = F.expr(
            f"array({', '.join(f'{accept_probs[k]}D' for k in support)})"
        )
        alias_array = F.expr(f"array({', '.join(f'{aliases[k]}L' for k in support)})")
        is_accepted = self.uniform(f"{label}/keep") < F.get(prob_array, index)
        return F.when(is_accepted, candidate).otherwise(F.get(alias_array, index))

    def timestamp(
        self, label: str, start: datetime, end: datetime, step: timedelta
    ) -> Column:
        """Sample a ``timestamp_ntz`` uniformly from ``[start, end]`` in increments of ``step``."""
        n_steps = self.integer(label, 0, (end - start) // step)
        step_interval = F.expr(f"INTERVAL '{step.total_seconds():.6f}' SECOND")
        return F.expr(f"TIMESTAMP_NTZ '{start.isoformat()}'") + n_steps * step_interval

    def _bits_sql(self, label: str) -> str:
        digest = hashlib.blake2b(
            f"{self.seed}/{label}".encode(), digest_size=7
        ).digest()
        return (
            f"xxhash64({int.from_bytes(digest)}L, {', '.join(map(quoted, self.keys))})"
        )

    def _unit_sql(self, label: str) -> str:
        return f"(shiftrightunsigned({self._bits_sql(label)}, 11) * {2.0**-53}D)"


def _build_alias_table(
    weights: Mapping[int, float],
) -> tuple[dict[int, float], dict[int, int]]:
    """Return each outcome's acceptance probability and the alias to use when it is rejected."""
    scale = len(weights) / sum(weights.values())
    accept_probs = {outcome: weight * scale for outcome, weight in weights.items()}
    aliases = {outcome: outcome for outcome in weights}
    underfull = [outcome for outcome in accept_probs if accept_probs[outcome] < 1]
    overfull = [outcome for outcome in accept_probs if accept_probs[outcome] >= 1]
    while underfull and overfull:
        small, large = underfull.pop(), overfull[-1]
        aliases[small] = large
        accept_probs[large] -= 1 - accept_probs[small]
        if accept_probs[large] < 1:
            underfull.append(overfull.pop())
    return accept_probs, aliases
