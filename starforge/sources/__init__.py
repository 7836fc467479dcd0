"""Readers of the shop's raw extracts, change capture and table writers."""
