"""End-to-end jobs that read from paths or a warehouse and write their results."""
