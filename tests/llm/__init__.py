"""Tests for the training-data operators. All texts, chat turns and pages are synthetic."""
