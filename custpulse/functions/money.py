"""Exact money totals from DOUBLE amounts.

Amounts are summed as decimals, so the total does not depend on the order in which
partial sums are combined, and then rounded half-up to two decimals. A total is NULL
when the group has no amount, when any amount is NaN, infinite or too large for the
working decimal, or when the sum overflows.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from custpulse.functions.text import ColumnOrName, _col

WORK_TYPE = "decimal(38,12)"
MONEY_TYPE = "decimal(18,2)"


def money_value(amount: ColumnOrName) -> Column:
    """The amount as an exact decimal, or NULL when it is NULL or not representable."""
    return _col(amount).try_cast(WORK_TYPE)


def money_bad(amount: ColumnOrName) -> Column:
    """TRUE for an amount that is present but cannot be summed exactly (NaN, inf, huge)."""
    a = _col(amount)
    return a.isNotNull() & money_value(a).isNull()


def money_partial(amount: ColumnOrName) -> tuple[Column, Column]:
    """Aggregate expressions for a partial total: (decimal sum, poisoned flag)."""
    v = money_value(amount)
    total = F.try_sum(v)
    poisoned = (F.coalesce(F.max(money_bad(amount)), F.lit(False))
                | (total.isNull() & (F.count(v) > 0)))
    return total, poisoned


def money_merge(partial_sum: ColumnOrName, poisoned: ColumnOrName) -> tuple[Column, Column]:
    """Aggregate expressions combining partial totals made by :func:`money_partial`."""
    s = _col(partial_sum)
    total = F.try_sum(s)
    bad = (F.coalesce(F.max(_col(poisoned)), F.lit(False))
           | (total.isNull() & (F.count(s) > 0)))
    return total, bad


def money_final(total: ColumnOrName, poisoned: ColumnOrName) -> Column:
    """Round a (sum, poisoned) pair half-up to DECIMAL(18,2); NULL when poisoned or too big."""
    return F.when(~_col(poisoned), _col(total).try_cast(MONEY_TYPE))


def exact_money_total(amount: ColumnOrName) -> Column:
    """Aggregate: exact sum of the amounts, rounded half-up to DECIMAL(18,2)."""
    total, poisoned = money_partial(amount)
    return money_final(total, poisoned)
