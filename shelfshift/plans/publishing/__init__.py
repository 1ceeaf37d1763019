"""Publishing jobs: gated uploads, lookup tables, role extracts and the roster archive."""
