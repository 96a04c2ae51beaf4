"""Multi-stage plans: the full refresh and the incremental summary update."""
