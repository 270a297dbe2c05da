"""Readers and writers: stored tables, delimited feeds, workbooks, exports."""
