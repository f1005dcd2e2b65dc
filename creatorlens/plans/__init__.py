"""Composed stages, writing jobs and the named queries."""
