"""Column expressions for text, dates, amounts and report formats. None of them leaves the JVM."""
