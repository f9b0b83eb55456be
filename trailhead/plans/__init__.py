"""Jobs: the timeline, the cohort reports and the analyses built on them."""
