"""Named jobs: each reads the tables under ``tables_dir`` and returns a lazy DataFrame.

Parameters that a caller usually varies (a recording name, a sort key, a frame range) are keyword
arguments; their defaults are representative values.
"""
