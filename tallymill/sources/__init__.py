"""Readers and writers: tables, text directories, sorted files, SequenceFiles and merge tables."""
