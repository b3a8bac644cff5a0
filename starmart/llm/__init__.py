"""Operators that turn a web crawl into training data for language models.

Document DataFrames have an integer `doc_id` and a string `text` column; page DataFrames have `url`
and `html` columns. Other columns may have any name. Columns added by an operator overwrite input
columns with the same name, and empty input produces empty output.
"""
