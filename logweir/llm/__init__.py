"""Text corpus preprocessing for language model training.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, null
text is treated as empty, empty input produces empty output, and added columns overwrite input
columns of the same name. Nothing else in logweir depends on this package.
"""
