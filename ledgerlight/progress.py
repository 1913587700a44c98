"""Progress logging for job steps."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def logged(log: logging.Logger, step: str) -> Iterator[None]:
    """Log the start and end of a step. Exceptions are logged and re-raised."""
    log.info("Started: %s", step)
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        # Log only the exception type: database error messages may contain the connection string.
        log.error("Failed: %s (%s)", step, type(error).__name__)
        raise
    log.info("Finished: %s (%.1f s)", step, time.monotonic() - start_time)
