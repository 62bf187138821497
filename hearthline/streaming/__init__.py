"""Structured Streaming jobs that incrementally update stored tables as new rows arrive.

Housing data is revised years after the fact, so the streams set no watermark and never drop late data. Results
depend only on the input rows, not on arrival order, batch size or restarts.
"""
