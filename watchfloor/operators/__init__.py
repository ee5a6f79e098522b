"""Relational operators that Spark does not provide, built from DataFrame operations.

None of them compares all pairs of rows in a group or requires an entire group in a single task.
"""
