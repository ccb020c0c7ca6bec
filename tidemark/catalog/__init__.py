"""Catalog tables over lake files: external tables, loads, exports and bound queries."""
