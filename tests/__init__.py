"""Tests for the watchlake library."""
