"""Structured Streaming pipelines of the speed layer and the star loader."""
