"""Readers and writers: the raw sale feed, attribute snapshots, roster and the output file."""
