"""Where data comes from and where tables live: raw Parquet and CSV readers, the
versioned table store with its atomic switch, and the Bronze loads."""
