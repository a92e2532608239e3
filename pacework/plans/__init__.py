"""Runnable jobs: read a data folder's tables, apply operators, write results."""
