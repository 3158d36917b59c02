"""Readers, line parsers, table writers, exports and the text report."""
