"""Operations on text corpora for language-model training data.

Every operator takes DataFrames and returns one; the query functions beside them read the tables
of a data folder. Only this package's own modules use it.
"""
