"""starforge: a PySpark library that builds and incrementally maintains a retail star schema.

The library turns raw extracts of an online shop's transactional tables into a
Kimball warehouse: change capture, cleansing with a quarantine of bad rows,
hierarchy flattening, exact discount allocation, surrogate keys, type-1 and
type-2 dimensions, point-in-time fact loads, audits and reports.  Every step is
a DataFrame-in / DataFrame-out function, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
