"""Column expressions for labels, chat text, summaries and model answers. All run in the JVM."""
