"""Run the cases of a parametrised test concurrently.

Test tables are so small that a Spark job spends most of its time waiting on stage scheduling.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target


def run_checks_concurrently(
    check: Callable, param_name: str, request: pytest.FixtureRequest, max_workers: int
) -> Iterator[dict[object, Future]]:
    """Submit ``check`` for each selected value of ``param_name``. Use in a module-scoped fixture."""
    tests = (test for test in request.session.items if test.module is request.module)
    cases = [
        test.callspec.params[param_name]
        for test in tests
        if param_name in test.fixturenames
    ]
    make_inheritable = inheritable_thread_target(request.getfixturevalue("spark"))
    pool = ThreadPoolExecutor(max_workers)
    yield {case: pool.submit(make_inheritable(check), case) for case in cases}
    pool.shutdown(cancel_futures=True)
