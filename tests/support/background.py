"""Run a module's test cases concurrently, since a single small query uses only a fraction of the cores."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def start_selected_cases(
    request: pytest.FixtureRequest, param_name: str, run_case: Callable
) -> Iterator[dict[object, Future]]:
    """Submit ``run_case`` for each value of ``param_name`` in the selected tests. For use in a module-scoped fixture."""
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = dict.fromkeys(test.callspec.params[param_name] for test in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_case, case) for case in cases}
        pool.shutdown(cancel_futures=True)
