"""The data work of the signal job, as DataFrame -> DataFrame functions."""
