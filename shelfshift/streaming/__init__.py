"""Streaming jobs that process the change feeds and the request log as new files arrive."""
