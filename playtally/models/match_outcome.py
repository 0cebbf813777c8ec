"""Predict match win probabilities with a Bradley-Terry model."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    sqrt,
    struct,
    zeroifnull,
)

from playtally.functions import times
from playtally.functions.constants import empty_table
from playtally.operators.history import (
    filter_decided_matches,
    explode_player_ids,
    deduplicate_records,
)
from playtally.operators.joins import SkewedKeys
from playtally.storage.scratch import materialize, materialize_iteration

_PLAYER_SCHEMA = "user_id string, strength double, variance double"
_PRIOR_VARIANCE = 1.0
# Both players in a match are updated simultaneously, so a full Newton step would overshoot.
_STEP_SIZE = 0.8


@dataclass(frozen=True)
class BradleyTerryModel:
    """A Bradley-Terry model: the log-odds that A wins are A's strength minus B's, plus a seat bias.

    ``players`` has ``user_id``, ``strength`` and its ``variance``. Unseen players use the prior.
    """

    players: DataFrame
    seat_edge: float = 0.0

    @classmethod
    def fit(cls, decided_matches: DataFrame, iterations: int = 4) -> BradleyTerryModel:
        """Fit all players simultaneously with damped Newton steps on per-pairing aggregates."""
        pairings = materialize(
            decided_matches.groupBy("user_a", "user_b").agg(
                count("*").alias("games"), count_if("a_won").alias("a_wins")
            )
        )
        skewed_players = _find_skewed_players(pairings)
        model = cls(empty_table(pairings.sparkSession, _PLAYER_SCHEMA))
        for _ in range(iterations):
            model = model._improved(pairings, skewed_players)
        return model

    def predict(self, pairings: DataFrame) -> DataFrame:
        """Add ``p_a_wins``, which shrinks towards 0.5 as the players' strength variance grows."""
        uncertainty_scale = sqrt(
            1 + math.pi / 8 * (col("variance_a") + col("variance_b"))
        )
        win_prob = _logistic(self._log_odds() / uncertainty_scale).alias("p_a_wins")
        return self._attach(pairings, _find_skewed_players(pairings)).select(
            *pairings.columns, win_prob
        )

    def _improved(
        self, pairings: DataFrame, skewed_players: SkewedKeys
    ) -> BradleyTerryModel:
        win_prob = _logistic(self._log_odds())
        games = col("games")
        residual = col("a_wins") - games * win_prob
        seats = [
            struct(
                col(f"user_{seat}").alias("user_id"),
                col(f"strength_{seat}").alias("strength"),
                lit(sign).alias("sign"),
            )
            for seat, sign in (("a", 1), ("b", -1))
        ]
        player_residuals = self._attach(pairings, skewed_players).select(
            inline(array(*seats)),
            residual.alias("surprise"),
            (games * win_prob * (1 - win_prob)).alias("information"),
        )
        strength = col("strength")
        variance = 1 / (F.sum("information") + 1 / _PRIOR_VARIANCE)
        gradient = F.sum(col("sign") * col("surprise")) - strength / _PRIOR_VARIANCE
        updates = player_residuals.groupBy("user_id", strength).agg(
            (strength + _STEP_SIZE * variance * gradient).alias("moved"),
            variance.alias("variance"),
            F.sum("surprise").alias("surprise"),
            F.sum("information").alias("information"),
        )
        seat_bias_step = zeroifnull(
            F.sum("surprise") / (F.sum("information") + 1 / _PRIOR_VARIANCE)
        )
        players = materialize_iteration(updates)
        updated_players = players.select(
            "user_id", col("moved").alias("strength"), "variance"
        )
        return BradleyTerryModel(
            updated_players,
            self.seat_edge + _STEP_SIZE * players.agg(seat_bias_step).first()[0],
        )

    def _attach(self, pairings: DataFrame, skewed_players: SkewedKeys) -> DataFrame:
        for seat in "ab":
            user = f"user_{seat}"
            strength = f"strength_{seat}"
            variance = f"variance_{seat}"
            joined = skewed_players.join(
                pairings, self.players.toDF(user, strength, variance), user, "left"
            )
            pairings = joined.fillna({strength: 0.0, variance: _PRIOR_VARIANCE})
        return pairings

    def _log_odds(self) -> Column:
        return col("strength_a") - col("strength_b") + self.seat_edge


def predict_match_outcomes(matches: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on decided matches before the cutoff and predict those at or after it."""
    is_before_cutoff = col("event_time") < times.timestamp_literal(cutoff)
    train_matches, test_matches = (
        deduplicate_records(
            filter_decided_matches(matches).filter(condition),
            "user_a",
            "user_b",
            "a_won",
        )
        for condition in (is_before_cutoff, ~is_before_cutoff)
    )
    return (
        BradleyTerryModel.fit(train_matches)
        .predict(test_matches)
        .select("record_id", "a_won", "p_a_wins")
    )


def _find_skewed_players(pairings: DataFrame) -> SkewedKeys:
    return SkewedKeys.of(
        pairings.select(explode_player_ids("user_a", "user_b")), "user_id"
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
