"""Column expressions that run in the JVM and behave the same with ANSI mode on or off."""
