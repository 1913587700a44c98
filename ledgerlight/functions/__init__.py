"""Column expressions for money, dates and text. All run in the JVM, without Python UDFs."""
