"""Table maintenance jobs: loading, merging, compaction and retention."""
