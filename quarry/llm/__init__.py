"""Training-data preparation: URL filters, near-duplicate joins, source mixing,
conversation linking, packing, quality scores, vector search and token files.

``jobs`` holds one function ``job(spark, root)`` per result; the other modules
hold the operators those jobs apply.
"""
