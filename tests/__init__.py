"""Tests for the matchflow package. All names, keys and feed responses are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
