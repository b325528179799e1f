"""Test data builders, comparison helpers and brute-force reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite(
    "tests.support.compare", "tests.support.jobs", "tests.support.brute_force"
)
