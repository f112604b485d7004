"""Tests for the ridelake library."""

import pytest

pytest.register_assert_rewrite("tests.support")
