"""Jobs and reports: each module turns raw or processed tables into a result table."""
