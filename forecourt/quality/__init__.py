"""Data quality checks for the crawl, the raw feed, the warehouse and its load jobs."""
