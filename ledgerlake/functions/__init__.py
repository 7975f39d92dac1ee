"""Column expressions shared by the ledger operators (all JVM built-ins)."""
