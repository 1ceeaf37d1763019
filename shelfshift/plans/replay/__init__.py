"""Replay all three change feeds against the stored tables, statement by statement.

``journal`` is the entry point. It passes statements that are valid in isolation to ``settlement``,
which operates on the table-agnostic rows defined in ``images``.
"""
