"""File-format names accepted by the loaders and exporters."""

from __future__ import annotations

# Avro ships as a data source class that is not always registered under its
# short name; resolve it by class so that it works either way.
_FORMAT_CLASSES = {
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
}


def resolve_format(fmt: str, allowed: tuple[str, ...] = ("parquet", "avro")) -> str:
    """Spark data-source name for ``fmt`` (case-insensitive); ``ValueError`` if not allowed."""
    if not isinstance(fmt, str):
        raise ValueError(f"format must be text, got {fmt!r}")
    name = fmt.strip().lower()
    if name not in allowed:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {', '.join(allowed)}")
    return _FORMAT_CLASSES.get(name, name)
