"""Test data builders, pure-Python reference implementations and comparison helpers."""
