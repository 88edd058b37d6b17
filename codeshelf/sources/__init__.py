"""Readers that turn raw inputs (text lines, zip archives, workbooks, HTML pages) into rows."""
