"""Readers and writers: the ball feed, score sheets, provider records, CSV files."""
