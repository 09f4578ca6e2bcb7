"""Numeric column expressions: half-even rounding and special functions.

Spark SQL has no erfc or incomplete beta; both are reached through
``try_reflect`` on commons-math, which ships with Spark. ``try_reflect``
returns NULL for a NULL argument instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Scale, round half to even, scale back (2.5 -> 2, 0.15 at 1 digit -> 0.2)."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def erfc(col: Column) -> Column:
    """Complementary error function of a double column."""
    return F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        col.cast("double"),
    ).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta function I_x(a, b)."""
    return F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def chi_square_1df_upper_tail(chi2: Column) -> Column:
    """P(X >= chi2) for one degree of freedom: erfc(sqrt(chi2 / 2))."""
    return erfc(F.sqrt(chi2 / F.lit(2.0)))


def student_t_two_sided(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: I_{dof/(dof+t^2)}(dof/2, 1/2)."""
    x = dof / (dof + t * t)
    return regularized_beta(x, dof / F.lit(2.0), F.lit(0.5))


def flag(predicate: Column) -> Column:
    """1 where the predicate is true, 0 where it is false or NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def int_text(col: Column) -> Column:
    """Text of a number rounded half to even to a whole number ('6.5' -> '6')."""
    return F.rint(col).cast("bigint").cast("string")


def fixed_text(col: Column, digits: int) -> Column:
    """Text of a number rounded half to even with a fixed number of decimals."""
    return F.format_string(f"%.{digits}f", round_half_even(col.cast("double"), digits))
