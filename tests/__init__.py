"""Tests for the indexpanel package."""
