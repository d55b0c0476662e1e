"""Structured Streaming jobs that keep stored facts and volumes current."""
