"""Structured Streaming forms of the log analyses, and the per-key replays
they share with the batch forms."""
