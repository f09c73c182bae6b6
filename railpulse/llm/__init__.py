"""Operators that prepare text corpora for language-model training.

Each module holds one operator and works on any DataFrame with the columns it
names; other columns are ignored, so a clashing name does no harm.  The heavy
work is split by Spark; numpy runs inside tasks on Arrow batches.
"""
