"""Readers and writers: input tables, block-text and catalog files, JSON reports and versioned outputs."""
