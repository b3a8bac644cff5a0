"""Lending library pipeline: load books, members and loans from CSV files and build two marts."""
