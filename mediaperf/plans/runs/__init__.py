"""Reports on past training runs and their hold-out predictions."""
