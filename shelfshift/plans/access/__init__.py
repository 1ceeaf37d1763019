"""Role-based access policy tables and audits. These jobs only report and do not enforce access."""
