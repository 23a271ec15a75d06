"""Jobs that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Every operator takes DataFrames and
column names, reads only the columns it names, and returns a DataFrame."""
