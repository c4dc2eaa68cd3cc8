"""Test suite for auditframe."""

import pytest

pytest.register_assert_rewrite("tests.draws", "tests.support")
