"""Query plans of the ledger: reports, checks, loads, changes, audit, dashboard."""
