"""Read-only rules for SQL texts, as one label expression.

This is a report over logged SQL, not access control: a query that also
touches a table outside the allowed list still passes when one allowed table
follows FROM or JOIN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statements that change data or schema, tested in this order.
FORBIDDEN_KEYWORDS = ("DELETE", "DROP", "INSERT", "UPDATE", "ALTER", "CREATE", "TRUNCATE", "GRANT", "REVOKE")
# Tables and views a read-only query may name.
ALLOWED_TABLES = ("locations", "orders", "order_items", "ai_orders", "ai_order_items")

# Word characters are ASCII letters, digits and underscore.
_NOT_WORD_BEFORE = r"(?<![A-Za-z0-9_])"
_NOT_WORD_AFTER = r"(?![A-Za-z0-9_])"
# White space as JavaScript and most SQL editors see it.
_SPACE = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"


def _word(word: str) -> str:
    return f"{_NOT_WORD_BEFORE}{word}{_NOT_WORD_AFTER}"


def audit_label(sql: Column) -> Column:
    """The first rule the text fails, or 'valid'.

    not_select, no_select_in_with, keyword:<WORD>, no_allowed_table, valid.
    """
    text = F.upper(F.regexp_replace(sql, rf"^{_SPACE}+|{_SPACE}+$", ""))
    is_select = text.startswith("SELECT")
    is_with = text.startswith("WITH")
    label = F.when(~is_select & ~is_with, F.lit("not_select")).when(
        is_with & ~text.rlike(_word("SELECT")), F.lit("no_select_in_with")
    )
    for kw in FORBIDDEN_KEYWORDS:
        label = label.when(text.rlike(_word(kw)), F.lit(f"keyword:{kw}"))
    tables = "|".join(ALLOWED_TABLES)
    table_ref = rf"(?i){_NOT_WORD_BEFORE}(FROM|JOIN){_SPACE}+[\"`]?({tables}){_NOT_WORD_AFTER}"
    return label.when(~sql.rlike(table_ref), F.lit("no_allowed_table")).otherwise(F.lit("valid"))
