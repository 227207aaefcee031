"""Structured Streaming jobs that incrementally update tables as files arrive.

Late rows are never dropped, and each job resumes from its checkpoint without losing or duplicating rows.
"""
