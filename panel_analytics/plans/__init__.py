"""Jobs: operators bound to stored tables, reports and pipelines that write results."""
