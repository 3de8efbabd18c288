"""Graph algorithms implemented with joins and aggregations.

Graphs are DataFrames of distinct ``(src, dst)`` edges between bigint ids, without self-loops.
Iterative algorithms materialize their state in the shared directory, run until convergence, and
raise ``ConvergenceError`` rather than return a partial result.
"""


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm does not converge within its pass limit."""
