"""Batch DataFrame operators."""
