"""Detection patterns and normalisers for personal data.

The patterns are Java regular expressions used with ``rlike``,
``regexp_count`` and ``regexp_replace``; they also run unchanged in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# PII type codes used in inventories and answers.
PII_NONE = 0
PII_EMAIL = 1
PII_PHONE = 2
PII_LABELS = {PII_EMAIL: "E-mail address", PII_PHONE: "Telephone number"}

# E-mail address anywhere in a text.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}"
# International telephone number with a leading '+'; keeps out card numbers and
# IP addresses, misses national forms.
PHONE_PATTERN = r"\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{4}"

EMAIL_PLACEHOLDER = "[email]"
PHONE_PLACEHOLDER = "[phone]"

# A reviewer's menu answer: 0, 1 or 2 in ASCII digits, surrounding white space allowed.
VALID_ANSWER = r"^\s*[012]\s*$"


def column(name: str) -> Column:
    """A column by its exact name; dots, spaces and backticks are quoted, so
    ``a.b`` is the column named ``a.b``, not field ``b`` of ``a``."""
    return F.col("`" + name.replace("`", "``") + "`")


def col_(c: str | Column) -> Column:
    return column(c) if isinstance(c, str) else c


def normalized(c: str | Column) -> Column:
    """Trimmed of leading and trailing spaces and lower-cased; plain equality
    on this form is how masking rules and erasure matching compare e-mails."""
    return F.lower(F.trim(col_(c)))


def identity(c: str | Column) -> Column:
    """E-mail identity: trimmed of leading and trailing spaces, lower-cased;
    NULL for NULL and for an empty result."""
    v = F.lower(F.trim(col_(c)))
    return F.when(v != "", v)


def email_identifier(c: str | Column) -> Column:
    """Identity that also must contain '@', else NULL."""
    v = identity(c)
    return F.when(v.contains("@"), v)


def phone_identifier(c: str | Column) -> Column:
    """Telephone number reduced to its ASCII digits; NULL when none remain."""
    v = F.regexp_replace(col_(c), "[^0-9]", "")
    return F.when(v != "", v)


# Every e-mail match holds an '@' and every phone match a '+'. Checking for
# that character first (a plain substring search) spares the regular
# expression on the many values, and long texts, that cannot match.
def has_email(c: str | Column) -> Column:
    v = col_(c)
    return v.contains("@") & v.rlike(EMAIL_PATTERN)


def has_phone(c: str | Column) -> Column:
    v = col_(c)
    return v.contains("+") & v.rlike(PHONE_PATTERN)


def _count(c: str | Column, marker: str, pattern: str) -> Column:
    v = col_(c)
    return (F.when(v.isNull(), F.lit(None).cast("int"))
            .when(v.contains(marker), F.regexp_count(v, F.lit(pattern)))
            .otherwise(F.lit(0)))


def count_email(c: str | Column) -> Column:
    """Non-overlapping e-mail matches, left to right."""
    return _count(c, "@", EMAIL_PATTERN)


def count_phone(c: str | Column) -> Column:
    """Non-overlapping telephone matches, left to right."""
    return _count(c, "+", PHONE_PATTERN)


def redact_emails(c: str | Column) -> Column:
    """E-mail addresses become [email]."""
    v = col_(c)
    return F.when(v.contains("@"), F.regexp_replace(v, EMAIL_PATTERN, EMAIL_PLACEHOLDER)).otherwise(v)


def redact_text(c: str | Column) -> Column:
    """E-mail addresses become [email], then telephone numbers [phone]."""
    step = redact_emails(c)
    return F.when(step.contains("+"), F.regexp_replace(step, PHONE_PATTERN, PHONE_PLACEHOLDER)
                  ).otherwise(step)


def answer_code(answer: str | Column) -> Column:
    """The PII code of a typed menu answer, NULL when the answer is invalid."""
    a = col_(answer)
    return F.when(a.rlike(VALID_ANSWER),
                  F.regexp_extract(a, "[012]", 0).cast("int"))


def login_token(c: str | Column) -> Column:
    """One-way token of a login name: SHA-256 hex of its identity."""
    return F.sha2(identity(c), 256)
