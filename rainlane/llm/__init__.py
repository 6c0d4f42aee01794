"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its operators accept any DataFrame with an
integer id column and a text column. Unless documented otherwise:

- every input row is returned, including duplicates, with its other columns unchanged;
- an added column overwrites any input column of the same name;
- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema.
"""
