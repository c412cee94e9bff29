"""Data lake maintenance: merges, current-state tables, summaries, compaction and reads."""
