"""Tests for the corpus operators. All generated texts and labels are synthetic."""
