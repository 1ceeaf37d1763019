"""Validated, atomic writes. Each job publishes new tables without modifying its input."""
