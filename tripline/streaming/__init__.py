"""Streaming jobs. Each streams its input into output tables and returns their contents."""
