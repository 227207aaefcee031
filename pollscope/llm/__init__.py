"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

All operators process texts without truncation, return empty output for empty input, and accept DataFrames with extra
columns. Each operator's docstring describes how it handles nulls, empty texts, ties and duplicate rows, and which
columns it overwrites.
"""
