"""Readers for the raw inputs: tables, JSON feed pages, workbooks and remote services."""
