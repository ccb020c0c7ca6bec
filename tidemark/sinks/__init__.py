"""Writing DataFrames to the lake: replace, append, partitioned and day-partition writes."""

from tidemark.sinks.files import (
    append_files,
    land_batch,
    overwrite_dataset,
    overwrite_partitions,
    write_partitioned,
)

__all__ = ["append_files", "land_batch", "overwrite_dataset", "overwrite_partitions", "write_partitioned"]
