"""Run parametrized test cases concurrently, since a single case underutilizes Spark."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_cases(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit `check(tables, name)` for every selected test that uses the requesting fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = [
        (test.callspec.params["tables"], test.callspec.params["name"]) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(check, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
