"""Graph operators: functions that transform an edge DataFrame (``src``, ``dst``) into a result DataFrame.

Terminology: an *edge* is a row with two non-null endpoints, including duplicates and self-loops.
A *link* is a deduplicated edge that is not a self-loop. A *pair* is an unordered vertex pair, stored as ``a < b``.
"""
