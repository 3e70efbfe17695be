"""Tests that graph operators limit shuffle volume without changing their results."""
