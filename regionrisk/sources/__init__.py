"""Readers and writers. A location is any path or URI supported by the session's Hadoop file systems."""
