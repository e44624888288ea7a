"""Streaming jobs that update their output incrementally as files arrive.

Each job stores its output and state in one folder. Rerunning it on that folder resumes from the
checkpoint with exactly-once semantics. There is no watermark, so late rows are never dropped.
"""
