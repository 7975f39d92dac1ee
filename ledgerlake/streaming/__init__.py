"""Structured Streaming versions of the ledger jobs: balances and monthly
summaries kept current as entries arrive, and form submissions validated
and appended continuously."""
