"""End-to-end pipelines that apply several operators to the ledger in a single run."""
