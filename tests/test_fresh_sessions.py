"""Every job runs as the first job of a new session.

The JTS-backed SQL functions are registered per session; a job must register
them itself before it refers to them, whatever ran before it.
"""

import inspect

import pytest

from geotally.plans import ( evictions,
                             windows)


def test_functions_are_found_however_many_sessions_came_before(spark):
    from geotally.functions.jvm import ensure_functions

    for _ in range(50):
        fresh = spark.newSession()
        ensure_functions(fresh)
        assert fresh.catalog.functionExists("gt_pack")
        del fresh
