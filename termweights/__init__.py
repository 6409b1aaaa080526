"""Word weighting for large text collections on Spark.

Given documents as table rows, a listing of a directory with its lines, or a
directory of text files, the package computes token occurrences, term
counts, document sizes, document frequencies, posting lists and a term
frequency-inverse document frequency score for every word of every
document, with readers and writers for the plain-text stage formats.
"""

__all__ = ["corpus", "functions", "operators", "plans", "session", "sources", "streaming"]
