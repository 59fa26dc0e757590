"""Jobs that aggregate the feeds by day and join the results."""
