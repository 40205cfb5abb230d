"""Column expressions. All of them run in the JVM and give the same result in any session time zone or ANSI mode."""
