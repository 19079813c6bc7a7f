"""Plan-level building blocks: ranking, latest-row selection, sized joins, whole jobs."""
