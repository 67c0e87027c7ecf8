"""Readers and writers: collected tables, text log folders and rating lines."""
