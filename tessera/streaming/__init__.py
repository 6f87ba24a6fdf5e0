"""Structured Streaming jobs: line source, running word counts, top-N ranking and the cell upsert."""
