"""Helpers for skew mitigation and fault tolerance in graph jobs: salting, ordering, scratch tables and iteration."""
