"""Deterministic random draws based on a hash of a seed and a row's values.

Unlike ``rand``, they do not depend on row order or partitioning, so a task retried after an
executor failure produces the same values.
"""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53

# The probability of a Poisson(1) count above this is smaller than double precision can resolve.
_MAX_POISSON_COUNT = 18


def uniform(seed: int, *columns: str) -> Column:
    """Return a uniform draw from [0, 1), identical for rows with the same values in ``columns``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def uniform_to_poisson(column: str) -> Column:
    """Convert a column of uniform draws to Poisson(1) counts using the inverse CDF."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    when_clauses = (
        f"WHEN `{column}` < {cumulative_prob!r}D THEN {count}"
        for count, cumulative_prob in enumerate(itertools.accumulate(probabilities))
    )
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE {_MAX_POISSON_COUNT} END")
