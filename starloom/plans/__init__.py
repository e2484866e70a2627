"""Sales warehouse pipelines: cleansing rules, the bronze, silver and gold layers, and load and maintenance jobs."""
