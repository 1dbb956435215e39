"""Continuous and incremental ingestion: a curated incident table kept up to date from
a stream, month counts that follow corrections, weekly counts with a lateness limit, and
day-by-day upserts of delivered batches."""
