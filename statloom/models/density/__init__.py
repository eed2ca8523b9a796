"""Exact density-based clustering (DBSCAN; Ester et al., 1996)."""

__all__ = []
