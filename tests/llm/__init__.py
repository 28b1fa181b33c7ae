"""Tests for the corpus operators. All texts, URLs and vectors defined in them are synthetic."""
