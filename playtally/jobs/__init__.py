"""Jobs that maintain stored tables and reports, plus the end-to-end pipeline job."""
