"""End-to-end training and scoring jobs, as run from the command line."""
