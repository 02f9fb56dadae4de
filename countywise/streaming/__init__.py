"""Structured Streaming jobs: report totals, watermarked totals, entity trends, revisions."""
