"""Structured Streaming jobs that process files as they arrive and resume from checkpoints.

None uses a watermark: a bar or a fill can arrive years late and must still be processed. Records
are deduplicated against the stored table, because a state store would grow unbounded.
"""
