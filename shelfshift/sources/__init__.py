"""Read input tables and publish job outputs."""
