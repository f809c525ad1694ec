"""Structured Streaming jobs that incrementally update tables from logs, gauge files and history entries.

Data can reach the plant's systems days late and must still be included, so no job uses a watermark. Each
job converges to the same result as its batch counterpart, regardless of micro-batch order and size.
"""
