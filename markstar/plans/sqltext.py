"""Pieces of DuckDB SQL used by the check queries that sit beside each job.

The check queries state what a job returns in plain SQL over the raw tables
(registered as views under their table names); the tests run them in DuckDB and
compare with the Spark result.
"""

# Graded marks, one row per mark_id (repeated rows are exact copies).
MARKS = ("m AS (SELECT DISTINCT mark_id, on_date, student_id, group_id, teacher_id, "
         "subject_id, grade FROM mark WHERE grade BETWEEN 2 AND 5)")

# Every mark, one row per mark_id.
ALL_MARKS = ("am AS (SELECT DISTINCT mark_id, on_date, student_id, group_id, teacher_id, "
             "subject_id, grade FROM mark)")


def r2(total: str, count: str) -> str:
    """total / count rounded half away from zero to 2 decimals (total >= 0)."""
    return f"CAST(((200*({total})+({count})) // (2*({count}))) * 0.01 AS DECIMAL(18,2))"


def r2_signed(num: str, den: str) -> str:
    """num / den rounded half away from zero to 2 decimals, any sign (den > 0)."""
    return (f"CAST(sign({num}) * ((200*abs({num})+({den})) // (2*({den}))) * 0.01 "
            f"AS DECIMAL(18,2))")


def avg2(col: str = "grade") -> str:
    return r2(f"sum({col})", f"count({col})")
