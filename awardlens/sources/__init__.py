"""Readers and writers: input tables, the raw, processed and curated layers, the warehouse and the catalog."""
