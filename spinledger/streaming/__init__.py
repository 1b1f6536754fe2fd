"""Long-running and incremental jobs. Each stores its tables and checkpoint in a single folder."""
