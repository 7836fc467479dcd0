"""Generic warehouse operators: quarantine, de-duplication, joins, allocation, merges, keys, history."""
