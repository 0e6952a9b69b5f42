"""Readers for dump lines, decoded capture text and packet capture files."""
