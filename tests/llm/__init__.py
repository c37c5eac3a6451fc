"""Tests for the corpus operators. All texts, hosts and credentials are synthetic."""
