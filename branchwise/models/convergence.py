"""Convergence checks. The iteration limit is only a safeguard against fits that never converge."""

from __future__ import annotations

import logging

log = logging.getLogger(__name__)

ITERATION_LIMIT = 1000


def warn_if_not_converged(model_name: str, iterations: int) -> None:
    """Log a warning if a fit hit the iteration limit instead of reaching its tolerance."""
    if iterations >= ITERATION_LIMIT:
        log.warning(
            "the %s had not settled after %d iterations", model_name, iterations
        )
    else:
        log.info("the %s settled after %d iterations", model_name, iterations)
