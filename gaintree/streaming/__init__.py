"""Structured Streaming jobs.

Each job stores its checkpoint and output in one directory. Restarting from that directory resumes without data
loss or duplicates. No job sets a watermark or skips old files, because late-arriving data must still be processed.
"""
