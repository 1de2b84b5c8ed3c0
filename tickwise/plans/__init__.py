"""Complete batch jobs. Each takes a session and the folder holding the tables."""
