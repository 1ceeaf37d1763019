"""Generic distributed operators, independent of the warehouse domain."""
