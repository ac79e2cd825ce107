"""Run independent Spark jobs at the same time from driver threads."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# Independent table builds run this many at a time; each is a separate
# Spark job, so small tables no longer wait for one another.
DEFAULT_WORKERS = 4


def run_concurrently(tasks: dict[str, Callable[[], T]], workers: int = DEFAULT_WORKERS) -> dict[str, T]:
    """Run every task, at most ``workers`` at once, and return their results
    by name. The first failure is raised once all started tasks finish."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
