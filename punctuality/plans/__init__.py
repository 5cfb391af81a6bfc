"""Whole jobs: the report, the stored statistics and one function per job over a tables folder."""
