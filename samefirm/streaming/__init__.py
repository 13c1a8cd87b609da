"""Structured Streaming jobs over the CRM change feed and the review queue.

Each job processes all available data, stops, and returns its output table. When rerun with the
same ``output_dir``, it resumes from its checkpoint without losing or duplicating rows.
"""
