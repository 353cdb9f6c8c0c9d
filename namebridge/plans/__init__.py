"""Batch jobs that apply operators, quarantine invalid input, write results and report counts."""
