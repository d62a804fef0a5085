"""Business rules and distributed utilities shared across jobs."""
