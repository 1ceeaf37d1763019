"""Batch jobs, with one package per domain."""
