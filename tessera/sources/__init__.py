"""Readers and writers for the line-oriented inputs and outputs of the jobs."""
