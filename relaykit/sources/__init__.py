"""Readers and writers of the relay logs and of the tables the jobs produce."""
