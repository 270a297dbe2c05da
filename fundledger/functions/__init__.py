"""Column expressions: feed parsing, text repair and ledger row images."""
