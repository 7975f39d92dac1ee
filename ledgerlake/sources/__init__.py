"""Table schemas and readers, workbook files and ledger snapshots."""
