"""Batch jobs: each reads stored input, applies operators and writes its output under a run id."""
