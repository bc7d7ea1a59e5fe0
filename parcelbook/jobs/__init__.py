"""Batch entry points that write to the warehouse."""
