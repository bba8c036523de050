"""Structured Streaming jobs. None uses a watermark, because polls can arrive weeks late and must not be dropped."""
