"""Operations of a training-data pipeline: deduplication, filtering, scoring and packing."""
