"""Stream forms of the jobs, restartable from their checkpoints."""
