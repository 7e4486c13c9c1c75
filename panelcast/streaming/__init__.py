"""Structured Streaming jobs that process incoming uploads.

Uploads can arrive months late and must never be dropped, so no job uses a watermark. Each job stores its checkpoint
and tables under one directory, and resumes from that checkpoint when restarted with the same directory.
"""
