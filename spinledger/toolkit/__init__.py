"""Building blocks that know nothing about music, and keep jobs parallel when one key is hot."""
