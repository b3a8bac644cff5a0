"""Data import and export: databases, CSV drops, archives, exports and backups."""
