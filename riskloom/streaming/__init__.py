"""Structured Streaming jobs for real-time scoring and related materialized views."""
