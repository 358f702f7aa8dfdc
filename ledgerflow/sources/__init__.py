"""Readers and writers: landed tables, export files, record files, workbooks, REST pages."""
