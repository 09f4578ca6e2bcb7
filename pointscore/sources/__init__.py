"""Readers and writers: isolate extracts, feeds, catalogues, saved cards, CSV reports."""
