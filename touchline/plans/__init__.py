"""Whole builds over the raw inputs: the model DAG, full and incremental builds, jobs."""
