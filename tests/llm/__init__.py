"""Tests for the corpus operators. All texts, labels and URLs are synthetic."""
