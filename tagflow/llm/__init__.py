"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``tagflow.llm.jobs`` applies them
to whole tables.  Nothing else in ``tagflow`` imports this subpackage.
"""
