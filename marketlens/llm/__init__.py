"""Text corpus preprocessing for language model training.

Operators take documents with a long ``doc_id`` and a string ``text``. Unless documented otherwise,
they return each input row exactly once, with its original columns plus the output columns. An
output column overwrites any input column of the same name; no other name collisions can occur.
"""
