"""Domain-agnostic DataFrame operators.

Each assumes skewed input, where one key or duplicated row may make up a third of the data. It
handles this by aggregating before the shuffle, salting the key, or splitting its rows into blocks.
"""
