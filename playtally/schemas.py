"""Schema definitions for the three event types that game clients send.

Each definition drives both decoding (key, column name and type) and validation (presence, range
and length).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

INIT = "init"
MATCH = "match"
PURCHASE = "in-app-purchase"
EVENT_TYPES = (INIT, MATCH, PURCHASE)


class Kind(Enum):
    """The JSON types that a field accepts."""

    STRING = "string"
    INTEGER = "integer"
    NUMBER = "number"
    STRING_OR_INTEGER = "string or integer"
    OBJECT = "object"
    ANY = "any"


@dataclass(frozen=True)
class Field:
    """A payload key, its target column and its validation constraints.

    ``minimum`` applies only to numbers and ``max_length`` only to strings, which must be non-empty.
    """

    key: str
    column: str
    kind: Kind
    required: bool = True
    minimum: int = 0
    max_length: int | None = None
    children: tuple[Field, ...] = ()


Schema = tuple[Field, ...]

# Keys and constraints of the event format, as published to client developers.
EVENT_TYPE = Field("event-type", "event_type", Kind.STRING)
TIME = Field("time", "time_seconds", Kind.INTEGER)
USER_ID = Field("user-id", "user_id", Kind.STRING_OR_INTEGER, max_length=50)
COUNTRY = Field("country", "country", Kind.STRING, max_length=100)
PLATFORM = Field("platform", "platform", Kind.STRING, max_length=100)
PURCHASE_VALUE = Field("purchase_value", "purchase_value", Kind.NUMBER)
PRODUCT_ID = Field("product-id", "product_id", Kind.STRING, max_length=100)
USER_A = Field("user-a", "user_a", Kind.STRING, max_length=50)
USER_B = Field("user-b", "user_b", Kind.STRING, max_length=50)
POSTMATCH_SCHEMA: Schema = (
    Field("coin-balance-after-match", "coin_balance_after_match", Kind.INTEGER),
    Field("level-after-match", "level_after_match", Kind.INTEGER),
    Field("device", "device", Kind.STRING, max_length=200),
    Field("platform", "platform", Kind.STRING, max_length=10),
)
USER_A_INFO = Field(
    "user-a-postmatch-info", "user_a_info", Kind.OBJECT, children=POSTMATCH_SCHEMA
)
USER_B_INFO = Field(
    "user-b-postmatch-info",
    "user_b_info",
    Kind.OBJECT,
    required=False,
    children=POSTMATCH_SCHEMA,
)
WINNER = Field("winner", "winner", Kind.STRING, max_length=50)
GAME_TIER = Field("game-tier", "game_tier", Kind.INTEGER, minimum=5)
DURATION = Field("duration", "duration", Kind.INTEGER)

POSTMATCH_FIELDS: Schema = (USER_A_INFO, USER_B_INFO)

INIT_SCHEMA: Schema = (EVENT_TYPE, TIME, USER_ID, COUNTRY, PLATFORM)
PURCHASE_SCHEMA: Schema = (EVENT_TYPE, TIME, PURCHASE_VALUE, USER_ID, PRODUCT_ID)
MATCH_SCHEMA: Schema = (
    EVENT_TYPE,
    TIME,
    USER_A,
    USER_B,
    USER_A_INFO,
    USER_B_INFO,
    WINNER,
    GAME_TIER,
    DURATION,
)

# Fields that the live KPIs read, regardless of event type.
UNIFIED_SCHEMA: Schema = (
    EVENT_TYPE,
    TIME,
    PURCHASE_VALUE,
    USER_ID,
    COUNTRY,
    PLATFORM,
    PRODUCT_ID,
)

# Deduplicated union of the fields of all event types.
FULL_SCHEMA: Schema = tuple(dict.fromkeys(INIT_SCHEMA + PURCHASE_SCHEMA + MATCH_SCHEMA))

# A contract maps each event type to a closed schema (no extra fields allowed).
Contract = dict[str, Schema]

DOCUMENTED_CONTRACT: Contract = {
    INIT: INIT_SCHEMA,
    MATCH: MATCH_SCHEMA,
    PURCHASE: PURCHASE_SCHEMA,
}

# In practice, clients add a country to matches and purchases, and game tiers start at 1.
_UNCHECKED_COUNTRY = replace(COUNTRY, kind=Kind.ANY, required=False)
EMITTED_CONTRACT: Contract = {
    INIT: INIT_SCHEMA,
    MATCH: (
        *(
            replace(field, minimum=1) if field is GAME_TIER else field
            for field in MATCH_SCHEMA
        ),
        _UNCHECKED_COUNTRY,
    ),
    PURCHASE: (*PURCHASE_SCHEMA, _UNCHECKED_COUNTRY),
}

CONTRACT_PROFILES = {"documented": DOCUMENTED_CONTRACT, "emitted": EMITTED_CONTRACT}
