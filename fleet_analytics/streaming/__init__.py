"""Streaming jobs that keep rental tables and reports current from the feed."""
