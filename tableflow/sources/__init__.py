"""Readers for landed files, databases and remote stores."""
