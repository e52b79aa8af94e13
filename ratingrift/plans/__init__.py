"""Whole jobs and the shared study intermediates."""
