"""Column expressions shared by the operators. All run in the JVM, without Python UDFs."""
