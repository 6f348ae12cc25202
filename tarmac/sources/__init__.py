"""Readers and writers: the raw feed, the airport lookup, the status stream, file round trips."""
