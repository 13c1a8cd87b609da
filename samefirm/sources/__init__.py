"""Readers for source systems and writers for job output."""
