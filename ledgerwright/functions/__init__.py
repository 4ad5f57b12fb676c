"""Column expressions for codes, dates, accounts and report text. All of them run inside the JVM."""
