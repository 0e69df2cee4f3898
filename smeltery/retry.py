"""Step-level retries for outages that outlast Spark's own task retries."""

import logging
import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from smeltery.errors import PermanentError

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy with exponential backoff. Delays are in seconds and double on each failure."""

    attempts: int
    first_wait: float = 0.0
    jitter: float = 0.0
    sleep: Callable[[float], None] = time.sleep

    def run(self, step: Callable[[], Result], description: str) -> Result:
        """Run ``step`` with retries and return its result, or raise its last error.

        ``step`` must be idempotent.
        """
        for attempt in range(self.attempts - 1):
            try:
                return step()
            except PermanentError:
                raise
            except Exception as error:
                delay = self.first_wait * 2**attempt + random.uniform(0, self.jitter)
                log.warning(
                    "%s failed, next attempt in %.1f s: %s", description, delay, error
                )
                self.sleep(delay)
        return step()


IO_RETRY = RetryPolicy(attempts=5, first_wait=2.0, jitter=1.0)
LAYER_RETRY = RetryPolicy(attempts=2, first_wait=20.0)
NO_RETRY = RetryPolicy(attempts=1)
