"""Readers and writers: declared-schema table scans, JSON lines, and streaming log sources."""
