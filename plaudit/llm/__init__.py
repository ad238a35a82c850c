"""Operators that prepare text corpora for language-model training.

Each module holds one operator.  Operators take and return DataFrames (or are
column functions), read only the columns they are told to use, and therefore
accept tables with any other columns.  ``plaudit.llm.jobs`` applies them to the
stored tables of a data folder.
"""
