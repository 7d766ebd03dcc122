"""Batch jobs. Each takes an input and an output location and is safe to rerun after an interruption."""
