"""Readers and writers: named tables, workbook files and published outputs."""
