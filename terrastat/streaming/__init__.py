"""Streaming ingest and running quality counts of indicator files."""

from terrastat.streaming.observations import (
    observation_stream,
    quality_counts,
    start_cube_ingest,
    start_quality_counts,
)

__all__ = ["observation_stream", "quality_counts", "start_cube_ingest", "start_quality_counts"]
