"""Storage for results: scratch tables, resumable runs and the published warehouse."""
