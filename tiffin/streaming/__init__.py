"""Structured Streaming jobs. None uses a watermark, because late data still affects payouts."""
