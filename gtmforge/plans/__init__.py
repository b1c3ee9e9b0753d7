"""The warehouse model, the refresh job, reports, analyses, checks and audits."""
