"""Batting, bowling and fielding cards by the laws of the game, as a scorer would print them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnull,
    posexplode,
    row_number,
    shiftleft,
    struct,
    substring,
    when,
    zeroifnull,
)

from creaseline.functions.laws import (
    BALLS_PER_OVER,
    credited_to_bowler,
    is_bowler_wicket,
    is_faced,
    is_legal,
)
from creaseline.functions.measures import total, sum_if
from creaseline.functions.parsing import is_present
from creaseline.functions.ratios import exact_per_over, overs_notation
from creaseline.operators.blocked_window import BlockedWindow
from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import aggregate, alias_columns, sum_columns
from creaseline.schemas import INNINGS_KEY, OVER_KEY
from creaseline.silver.records import balls_to_sum, distinct_balls, drop_null_ball_keys
from creaseline.sources.scratch import materialize

# The kinds of dismissal behind each figure of a fielding card.
FIELDING_CREDITS = {
    "catches": ("caught", "caught and bowled"),
    "stumpings": ("stumped",),
    "run_outs": ("run out",),
}
# A placeholder id can put any number of players into one innings. More are numbered in blocks.
CROWDED_INNINGS = 10_000


def _aggregate_batter_innings(deliveries: DataFrame) -> DataFrame:
    """Per innings and player at either end: runs, balls faced and a sortable `arrival`."""
    balls = balls_to_sum(
        deliveries, "batter", "non_striker", "batsman_runs", faced=is_faced()
    )
    # Over and ball as one number keep the aggregate over all balls a hashed one.
    over = col("over").cast("long")
    ball = col("ball").cast("long")
    place = shiftleft(over, 32).bitwiseOR(ball + 2**31)
    ends = aggregate(
        balls,
        [*INNINGS_KEY, "batter", "non_striker"],
        place=F.min(place),
        runs=total("batsman_runs"),
        balls_faced=count_if("faced"),
    )
    either = posexplode(array("batter", "non_striker")).alias("end", "player")
    on_strike = col("end") == 0
    return aggregate(
        ends.select("*", either).dropna(subset=["player"]),
        [*INNINGS_KEY, "player"],
        arrival=F.min(struct("place", "end")),
        runs=sum_if(on_strike, "runs"),
        balls_faced=sum_if(on_strike, "balls_faced"),
    )


def _with_batting_position(batters: DataFrame) -> DataFrame:
    """Add each player's `position` in the innings. `batters` is read several times."""
    sizes = aggregate(batters, INNINGS_KEY, players=count("*"))
    crowded = Lookup(sizes.filter(col("players") > CROWDED_INNINGS), INNINGS_KEY)
    arrivals = Window.partitionBy(*INNINGS_KEY).orderBy("arrival", "player")
    usual = crowded.join(batters, "left_anti").withColumn(
        "position", row_number().over(arrivals)
    )
    block = struct("arrival", substring("player", 1, 2))
    order = BlockedWindow(INNINGS_KEY, ["arrival", "player"], block)
    in_blocks = order.apply(
        crowded.join(batters, "left_semi"), position=order.row_number()
    )
    return usual.unionByName(in_blocks)


def batting_cards(deliveries: DataFrame) -> DataFrame:
    """Everyone who came in to bat, in order, with their last recorded dismissal at either end."""
    card = [*INNINGS_KEY, "player"]
    wickets = drop_null_ball_keys(deliveries).dropna(subset=["player_dismissed"])
    dismissals = aggregate(
        wickets.withColumnRenamed("player_dismissed", "player"),
        card,
        out=F.max(struct("over", "ball", "dismissal_kind", "bowler")),
    )
    outcome = {
        "how_out": when(isnull("out"), "not_out").otherwise(col("out.dismissal_kind")),
        "dismissed_by": when(
            credited_to_bowler("out.dismissal_kind"), col("out.bowler")
        ),
    }
    batters = _with_batting_position(materialize(_aggregate_batter_innings(deliveries)))
    return batters.join(dismissals, card, "left").select(
        *card,
        col("position").cast("int"),
        "runs",
        "balls_faced",
        *alias_columns(outcome),
    )


def bowling_figures(deliveries: DataFrame) -> DataFrame:
    """Each bowler's overs, maidens, runs and wickets: byes are not charged, nor run-outs given."""
    own_extras = zeroifnull(when(~is_legal(), col("extra_runs")))
    charge = zeroifnull("batsman_runs").cast("long") + own_extras
    balls = balls_to_sum(
        deliveries.dropna(subset=["bowler"]),
        "bowler",
        legal=is_legal(),
        charge=charge,
        struck=is_bowler_wicket(),
    )
    counts = {
        "legal_balls": count_if("legal"),
        "runs_conceded": F.sum("charge"),
        "dots": count_if(col("legal") & (col("charge") == 0)),
        "wickets": count_if("struck"),
    }
    overs = aggregate(balls, [*OVER_KEY, "bowler"], **counts)
    maiden = (col("legal_balls") >= BALLS_PER_OVER) & (col("runs_conceded") == 0)
    figures = aggregate(
        overs,
        [*INNINGS_KEY, "bowler"],
        **sum_columns(*counts),
        maidens=count_if(maiden),
    )
    return figures.select(
        *[*INNINGS_KEY, "bowler", "legal_balls"],
        overs_notation("legal_balls").alias("overs"),
        *["runs_conceded", "dots", "maidens", "wickets"],
        exact_per_over("runs_conceded", "legal_balls").alias("economy"),
    )


def fielding_cards(deliveries: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs per player and innings; a return catch is the bowler's."""
    kind = col("dismissal_kind")
    fielded = (col("is_wicket") == 1) & kind.isin(*sum(FIELDING_CREDITS.values(), ()))
    player = when(kind == "caught and bowled", col("bowler")).otherwise(col("fielder"))
    credits = distinct_balls(
        deliveries.filter(fielded), "dismissal_kind", player=player
    )
    return aggregate(
        credits.filter(is_present("player")),
        [*INNINGS_KEY, "player"],
        **{
            name: count_if(kind.isin(*kinds))
            for name, kinds in FIELDING_CREDITS.items()
        },
        dismissals=count("*"),
    )
