"""Multi-step jobs that write tables. Each can be retried after a failure."""
