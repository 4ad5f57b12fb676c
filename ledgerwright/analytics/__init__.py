"""Reports on ledger account coding: audit coverage, miscoding rates and root causes, and the issue backlog."""
