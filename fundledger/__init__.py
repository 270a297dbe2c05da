"""fundledger: a nonprofit's single-entry ledger as Spark DataFrame jobs.

Load raw donation and payment feeds incrementally into donor, supplier,
account and ledger tables, check them against the ledger's rules, keep the
donor status history and the ledger's audit trail, and produce reports and
dashboard datasets.
"""
