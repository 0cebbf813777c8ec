"""Pure-Python reference implementations of the jobs, computed per record or per player."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta

from tests.made_up import EPOCH

# The country code-to-name mapping that enrichment must apply.
COUNTRY_NAMES = {
    "US": "United States",
    "PT": "Portugal",
    "GB": "United Kingdom",
    "BR": "Brazil",
    "FR": "France",
    "DE": "Germany",
    "IT": "Italy",
    "ES": "Spain",
}
INFO_KEYS = ("user-a-postmatch-info", "user-b-postmatch-info")
_MALFORMED = object()


def _parse_json(payload: bytes | None):
    try:
        return json.loads((payload or b"").decode())
    except ValueError:
        return _MALFORMED


def event(payload: bytes | None) -> dict | None:
    value = _parse_json(payload)
    return value if isinstance(value, dict) else None


def text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    # Spark's compact JSON escapes characters above U+FFFF.
    return re.sub("[\U00010000-\U0010ffff]", _escape_character, compact_json)


def _escape_character(match: re.Match) -> str:
    return json.dumps(match[0])[1:-1].upper().replace("U", "u")


def integer(value) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def number(value) -> float | None:
    return float(str(value)) if type(value) in (int, float) else None


def reject_reason(payload: bytes | None) -> str | None:
    value = _parse_json(payload)
    if not isinstance(value, dict):
        return "malformed_json" if value is _MALFORMED else "not_an_object"
    for info in (value.get(key, {}) for key in INFO_KEYS):
        is_allowed = isinstance(info, (str, list)) and "platform" not in info
        if not isinstance(info, dict) and not is_allowed:
            return "nested_not_object"
    return (
        "country_not_scalar" if isinstance(value.get("country"), (dict, list)) else None
    )


def enriched(value, path: tuple = ()):
    if isinstance(value, dict):
        return {key: enriched(child, (*path, key)) for key, child in value.items()}
    if not isinstance(value, str):
        return value
    if path in [("platform",), *((key, "platform") for key in INFO_KEYS)]:
        return value.upper()
    return COUNTRY_NAMES.get(value, value) if path == ("country",) else value


def expected_kpi_rows(events: list[dict]) -> list[tuple]:
    """Return the expected rows of all four KPIs, using exact distinct user counts."""
    groups = defaultdict(list)
    for record in events:
        seconds = integer(record.get("time"))
        if seconds is None or not 0 <= seconds <= 253402300799:
            continue
        minute = EPOCH + timedelta(minutes=seconds // 60)
        country = text(record.get("country"))
        groups["Distinct Users", minute, None].append(record)
        if record.get("event-type") == "in-app-purchase":
            groups["Financials", minute, None].append(record)
            groups["Revenue by Country", minute, country].append(record)
        if record.get("event-type") == "match":
            groups["Matches by Country", minute, country].append(record)

    rows = []
    for (kpi, minute, country), records in groups.items():
        values = (number(record.get("purchase_value")) for record in records)
        amounts = [
            value for value in values if value is not None and math.isfinite(value)
        ]
        revenue = sum(amounts) if amounts else None
        user_count = len({text(record.get("user-id")) for record in records} - {None})
        measures = {
            "Financials": (len(records), revenue, None),
            "Distinct Users": (None, None, user_count),
            "Revenue by Country": (None, revenue, None),
            "Matches by Country": (len(records), None, None),
        }
        rows.append(
            (kpi, minute, minute + timedelta(minutes=1), country, *measures[kpi])
        )
    return rows


def two_player_matches(rows: list[dict]) -> list[dict]:
    deduped = {row["record_id"]: row for row in rows}.values()
    return [row for row in deduped if len({row["user_a"], row["user_b"]} - {None}) == 2]


def decided_matches(rows: list[dict]) -> list[dict]:
    return [
        {**row, "loser": ({row["user_a"], row["user_b"]} - {row["winner"]}).pop()}
        for row in two_player_matches(rows)
        if row["winner"] in (row["user_a"], row["user_b"])
    ]


def glicko(rows: list[dict]) -> list[tuple]:
    games_by_week = defaultdict(lambda: defaultdict(list))
    for row in decided_matches(rows):
        games = games_by_week[(row["arrived_at"].toordinal() - 1) // 7]
        games[row["winner"]].append((row["loser"], 1))
        games[row["loser"]].append((row["winner"], 0))

    q = math.log(10) / 400
    ratings = {}
    game_counts = Counter()
    for week, games in sorted(games_by_week.items()):
        priors = {}
        for player in games:
            rating, deviation, last_week = ratings.get(player, (1500, 350, week))
            priors[player] = rating, min(
                350, math.sqrt(deviation**2 + 1225 * (week - last_week))
            )
        for player, (rating, deviation) in priors.items():
            precision, gradient = 1 / deviation**2, 0
            for opponent, score in games[player]:
                opponent_rating, opponent_deviation = priors[opponent]
                g = 1 / math.sqrt(1 + 3 * (q * opponent_deviation / math.pi) ** 2)
                expected = 1 / (1 + 10 ** (-g * (rating - opponent_rating) / 400))
                precision += (q * g) ** 2 * expected * (1 - expected)
                gradient += q * g * (score - expected)
            ratings[player] = rating + gradient / precision, precision**-0.5, week
            game_counts[player] += len(games[player])
    return [
        (player, *values[:2], game_counts[player]) for player, values in ratings.items()
    ]


def win_rank(rows: list[dict]) -> list[tuple]:
    matches = decided_matches(rows)
    wins, losses = (
        Counter(row[side] for row in matches) for side in ("winner", "loser")
    )
    num_players = len(wins | losses)
    scores = {player: 1 / num_players for player in wins | losses}
    for _ in range(20):
        dangling_mass = sum(
            score for player, score in scores.items() if not losses[player]
        )
        contributions = {player: dangling_mass / num_players for player in scores}
        for row in matches:
            contributions[row["winner"]] += scores[row["loser"]] / losses[row["loser"]]
        scores = {
            player: 0.15 / num_players + 0.85 * mass
            for player, mass in contributions.items()
        }
    return [
        (player, score, wins[player], losses[player])
        for player, score in scores.items()
    ]


def dense_core(rows: list[dict]) -> list[tuple]:
    match_counts = defaultdict(Counter)
    for row in two_player_matches(rows):
        match_counts[row["user_a"]][row["user_b"]] += 1
        match_counts[row["user_b"]][row["user_a"]] += 1

    def get_edge_weights(player: str) -> list[int]:
        return [
            n
            for opponent, n in match_counts[player].items()
            if n >= 3 and opponent in core
        ]

    core = set(match_counts)
    while low_degree := {
        player for player in core if len(get_edge_weights(player)) < 3
    }:
        core -= low_degree
    totals = {player: sum(get_edge_weights(player)) for player in core}
    return [
        (p, len(get_edge_weights(p)), n, n / match_counts[p].total())
        for p, n in totals.items()
    ]
