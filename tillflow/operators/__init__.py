"""Pure DataFrame-to-DataFrame building blocks of the retail jobs."""
