"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over DataFrames; :mod:`pageledger.llm.jobs`
applies them to a folder of tables. Operators read only the columns they name,
so further columns of any name may be present.
"""
