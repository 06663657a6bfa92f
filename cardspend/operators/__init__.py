"""DataFrame-to-DataFrame building blocks. Amounts flow as exact cents
(``decimal(18,2)``, sums ``decimal(28,2)``); ``as_doubles`` converts at the
edge."""

from cardspend.operators.common import as_doubles

__all__ = ["as_doubles"]
