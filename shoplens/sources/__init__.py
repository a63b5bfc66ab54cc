"""Readers of the shop tables and raw feed files, and writers of job outputs."""
