"""Run the cases of a slow parametrised test concurrently.

On small tables, query time is dominated by Spark planning and scheduling, leaving the cores idle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_CONCURRENT_CASES = 3


def submit_selected_cases(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for each selected test using the calling fixture; yield futures by node ID."""
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_CASES)
    yield {
        case.nodeid: pool.submit(check, **case.callspec.params)
        for case in request.session.items
        if case.module is request.module and request.fixturename in case.fixturenames
    }
    pool.shutdown(cancel_futures=True)
