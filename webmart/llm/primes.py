"""Prime table sizes, for which any positive stride smaller than the size visits every slot."""

import math
from itertools import count


def next_prime(lower_bound: int) -> int:
    """Return the smallest prime greater than or equal to ``lower_bound``."""
    candidates = count(max(2, lower_bound))
    return next(
        n for n in candidates if all(n % d for d in range(2, math.isqrt(n) + 1))
    )
