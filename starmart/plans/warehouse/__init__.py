"""The sales warehouse: raw tables, staging views, the star schema and table maintenance."""
