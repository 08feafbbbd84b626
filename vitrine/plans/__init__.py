"""End-to-end jobs. Each job takes a session and the folder holding the
stored tables (``<name>.parquet``) and returns a lazy DataFrame; jobs that
write files use a fresh folder under the session's checkpoint folder."""
