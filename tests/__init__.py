"""Tests of the tunestar library."""
