"""Readers and writers: raw feed tables, CSV feeds, the warehouse and exports."""
