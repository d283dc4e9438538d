"""Run parametrized test cases in a thread pool, since each mostly waits on small Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def cases_in_parallel(
    request: pytest.FixtureRequest, work: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``work`` with the parameters of each selected test using the requesting fixture."""
    selected = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            item.name: pool.submit(work, **item.callspec.params) for item in selected
        }
    finally:
        pool.shutdown(cancel_futures=True)
