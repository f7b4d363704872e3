"""Writers for the job outputs.  Every writer is idempotent: re-running it on the same rows adds nothing."""
