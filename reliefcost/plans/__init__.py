"""Jobs over a folder of raw tables: each is a function of (spark, raw_folder)."""
