"""Tests for the corpus operators. All texts, pages, addresses and numbers are synthetic."""
