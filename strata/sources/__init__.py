"""Readers, writers and tables: files and catalog tables that can record their changes."""
