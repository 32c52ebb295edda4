"""Tests for the cohortwise library."""
