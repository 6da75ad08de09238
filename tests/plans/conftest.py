"""Support for running slow training jobs concurrently.

Each job makes hundreds of short passes and would leave most cores idle on its own. A test declares
its jobs with ``@pytest.mark.trains(job, tables)`` and gets the results from ``trained``. These
tests run last, so that settings patched by other tests cannot leak into a job.
"""

from __future__ import annotations

import inspect

import pytest

CONCURRENT_JOBS = 4


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("trains") is not None)
