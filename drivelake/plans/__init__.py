"""Jobs that read from and write to a store. Each is safe to rerun, including after an interruption."""
