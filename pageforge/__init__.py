"""pageforge: consolidate stored web crawls into clean, audited record tables.

The library turns tables of already-fetched catalogue and quote pages (plus
rows delivered by upstream extractors) into one canonical record table.  Every
step is a DataFrame operator: follow pagination chains, honour robots rules,
extract records from HTML, clean and conform them, validate and quarantine,
deduplicate by fingerprint, profile quality, diff against earlier runs and
publish to CSV, Parquet and JDBC, in batch or as a resumable stream.
"""

RUN_TS_DEFAULT = "2026-02-15T00:00:00Z"
