"""Column expressions shared by batch and streaming jobs. All run in the JVM."""
