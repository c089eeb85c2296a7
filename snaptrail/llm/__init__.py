"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
:mod:`snaptrail.llm.jobs` applies them to a folder of tables.  Nothing else in
the library imports this subpackage.
"""
