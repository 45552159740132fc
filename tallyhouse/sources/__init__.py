"""Source data readers (workbooks, CSV, text rows, Parquet) and table storage."""
