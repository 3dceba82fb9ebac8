"""Declared schemas of the inspected database and of the job inputs.

Reads use these schemas instead of inferring them; a file whose schema differs
fails the read (see :func:`piiveil.sources.database.read_table`).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _B, _TS = (T.StringType(), T.LongType(), T.IntegerType(),
                       T.BooleanType(), T.TimestampNTZType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROPERTIES = _struct(
    ("property_id", _L), ("property_name", _S), ("country_code", _S), ("city", _S),
    ("owner_name", _S), ("owner_email", _S), ("owner_phone", _S),
    ("is_active", _B), ("created_at", _TS))

PROPERTY_CONTACTS = _struct(
    ("contact_id", _L), ("property_id", _L), ("contact_role", _S), ("full_name", _S),
    ("email", _S), ("phone", _S), ("is_emergency", _B), ("notes", _S),
    ("updated_at", _TS))

GUEST_REVIEWS = _struct(
    ("review_id", _L), ("property_id", _L), ("booking_ref", _S), ("guest_name", _S),
    ("guest_email", _S), ("rating", _I), ("language", _S), ("review_text", _S),
    ("submitted_at", _TS))

PAYOUT_ACCOUNTS = _struct(
    ("account_id", _L), ("property_id", _L), ("holder_name", _S), ("iban", _S),
    ("bank_name", _S), ("currency", _S), ("valid_from", _TS), ("valid_to", _TS))

LOGIN_EVENTS = _struct(
    ("event_id", _L), ("property_id", _L), ("login_name", _S), ("ip_address", _S),
    ("user_agent", _S), ("outcome", _S), ("event_time", _TS), ("ingested_at", _TS),
    ("session_info", _S))

ERASURE_REQUESTS = _struct(
    ("request_id", _L), ("property_id", _L), ("subject_email", _S),
    ("subject_phone", _S), ("scope", _S), ("status", _S), ("received_at", _TS),
    ("note", _S))

# Inventory: one entry per table, one label per column; pii codes
# 1 = e-mail address, 2 = telephone number, [] = no personal data.
COLUMN_LABEL = T.StructType([
    T.StructField("name", _S, True),
    T.StructField("pii", T.ArrayType(_I, True), True)])
INVENTORY = T.StructType([
    T.StructField("name", _S, True),
    T.StructField("columns", T.ArrayType(COLUMN_LABEL, True), True)])

REVIEW_ANSWERS = _struct(
    ("answer_id", _L), ("table_name", _S), ("column_name", _S), ("answer", _S),
    ("reviewer", _S), ("answered_at", _TS))

MASKING_RULES = T.StructType([
    T.StructField("plan_name", _S, True),
    T.StructField("plan_order", _I, True),
    T.StructField("rule_index", _I, True),
    T.StructField("table_name", _S, True),
    T.StructField("table_alias", _S, True),
    T.StructField("staging_name", _S, True),
    T.StructField("fields", T.ArrayType(_S, True), True),
    T.StructField("joins", T.ArrayType(T.StructType([
        T.StructField("table_name", _S, True),
        T.StructField("alias", _S, True),
        T.StructField("conditions", T.ArrayType(_S, True), True)]), True), True),
    T.StructField("conditions", T.ArrayType(_S, True), True),
    T.StructField("assignments", T.ArrayType(_S, True), True),
    T.StructField("key_pairs", T.ArrayType(T.StructType([
        T.StructField("target", _S, True),
        T.StructField("staged", _S, True)]), True), True),
])

# The inspected database, in catalog order, with the first column of each
# table being its row key.
DATABASE_SCHEMAS: dict[str, T.StructType] = {
    "properties": PROPERTIES,
    "property_contacts": PROPERTY_CONTACTS,
    "guest_reviews": GUEST_REVIEWS,
    "payout_accounts": PAYOUT_ACCOUNTS,
    "login_events": LOGIN_EVENTS,
    "erasure_requests": ERASURE_REQUESTS,
}
DATABASE_TABLES: tuple[str, ...] = tuple(DATABASE_SCHEMAS)

# Job inputs that live beside the database but are not part of it.
JOB_INPUT_SCHEMAS: dict[str, T.StructType] = {
    "column_inventory": INVENTORY,
    "review_answers": REVIEW_ANSWERS,
    "masking_rules": MASKING_RULES,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**DATABASE_SCHEMAS, **JOB_INPUT_SCHEMAS}

# Tables whose first column may repeat (at-least-once delivery).
REPEATABLE_KEY_TABLES = frozenset({"login_events"})
