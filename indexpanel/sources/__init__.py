"""Readers for the input tables and the raw files they contain, and storage for job output tables."""
