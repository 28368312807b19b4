"""Batch jobs with side effects: publishing messages or maintaining stored tables."""
