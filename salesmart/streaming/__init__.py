"""Structured Streaming consumers of the lake's landing zones."""
