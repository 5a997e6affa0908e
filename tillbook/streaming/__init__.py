"""Structured Streaming jobs that incrementally update published tables.

None of them sets a watermark: late corrections and payments are always processed, so results do
not depend on arrival order or micro-batch boundaries. The feed and bank payment streams may contain
duplicates; a ledger stream must contain each sale exactly once.
"""
