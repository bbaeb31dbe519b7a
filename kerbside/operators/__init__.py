"""Generic DataFrame transformations with no bus-specific logic.

Each operator assumes that a single hot key may account for a third of all rows, and its docstring explains
how it avoids sending all of that key's rows to one task.
"""
