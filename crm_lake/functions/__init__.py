"""Column expressions for the provider's values. All are built in, so they run in the JVM."""
