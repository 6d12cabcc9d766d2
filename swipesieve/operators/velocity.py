"""Card velocity features: a card's recent activity before each transaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesieve.functions.numeric import is_finite
from swipesieve.functions.temporal import seconds_between
from swipesieve.operators.reshape import union_by_name
from swipesieve.operators.timeline import NearestNonNull, Timeline, RunningSum
from swipesieve.schema import KEY

# Event types, in tie-break order for equal timestamps. The lookup (_ASKS) sorts first, so simultaneous
# transactions don't count each other, and a transaction exactly an hour or a day old is still included.
_ASKS, _ENTERS, _LEAVES_HOUR, _LEAVES_DAY = range(4)
_EVENT_OFFSET_HOURS = {_ASKS: 0, _ENTERS: 0, _LEAVES_HOUR: 1, _LEAVES_DAY: 24}

# With decimals, adding an amount to a running sum and later subtracting it cancels exactly. No decimal type
# covers every double, so amounts are bucketed by magnitude (twelve digits each), scaled and summed separately.
_AMOUNT_DECIMAL_TYPE = "decimal(38,10)"
_DIGITS_PER_MAGNITUDE = 12


def compute_card_velocity(transactions_df: DataFrame) -> DataFrame:
    """For each transaction, compute the card's prior 1h and 24h counts, 24h amount and time since the previous one.

    A sliding window frame would re-aggregate a busy card's whole day for every transaction. Instead, each
    transaction is added to the running totals once and subtracted once, so the cost is linear, and a
    ``Timeline`` distributes it across tasks. All four features are null if the card id or timestamp is null.
    """
    has_card_and_time = F.isnotnull("card_id") & F.isnotnull("occurred_at")
    events_df = transactions_df.filter(has_card_and_time).select(
        KEY,
        "card_id",
        F.when(is_finite("amount"), F.col("amount")).alias("amount"),
        F.inline(F.array(*map(_event, _EVENT_OFFSET_HOURS))),
    )
    finite_amounts_df = transactions_df.filter(has_card_and_time & is_finite("amount"))
    large_magnitudes = sorted(
        magnitude
        for (magnitude,) in finite_amounts_df.select(_magnitude()).distinct().collect()
        if magnitude
    )
    aggregates = {
        "n_1h": RunningSum(_count_delta(_LEAVES_HOUR)),
        "n_24h": RunningSum(_count_delta(_LEAVES_DAY)),
        **{
            f"sum_{magnitude}": RunningSum(_amount_delta(magnitude))
            for magnitude in (0, *large_magnitudes)
        },
        "previous_at": NearestNonNull(F.when(F.col("event") == _ENTERS, F.col("at"))),
    }
    windowed_df = Timeline(events_df, ["card_id"], ["at", "event", KEY]).scan(
        events_df, before=aggregates
    )
    rescaled_sums = (
        F.col(f"sum_{magnitude}").cast("double") * _magnitude_scale(magnitude)
        for magnitude in large_magnitudes
    )
    velocity_df = windowed_df.filter(F.col("event") == _ASKS).select(
        KEY,
        "n_1h",
        "n_24h",
        sum(rescaled_sums, F.round("sum_0", 2).cast("double")).alias("amount_24h"),
        seconds_between(F.col("previous_at"), F.col("at")).alias(
            "seconds_since_previous"
        ),
    )
    return union_by_name(
        [velocity_df, transactions_df.filter(~has_card_and_time).select(KEY)]
    )


def _event(kind: int) -> Column:
    event_time = F.col("occurred_at") + F.make_dt_interval(
        hours=F.lit(_EVENT_OFFSET_HOURS[kind])
    )
    return F.struct(event_time.alias("at"), F.lit(kind).alias("event"))


def _magnitude() -> Column:
    return F.greatest(
        F.floor(F.log10(F.abs("amount")) / _DIGITS_PER_MAGNITUDE), F.lit(0)
    )


def _magnitude_scale(magnitude: int) -> float:
    """Return a divisor that leaves large amounts at least seven integer digits, preserving full double precision."""
    return 10.0 ** (_DIGITS_PER_MAGNITUDE * magnitude - 6) if magnitude else 1.0


def _amount_delta(magnitude: int) -> Column:
    """Return an event's contribution to the 24-hour amount sum for one magnitude bucket."""
    scaled_delta = (
        _count_delta(_LEAVES_DAY) * F.col("amount") / _magnitude_scale(magnitude)
    )
    return F.when(_magnitude() == magnitude, scaled_delta).cast(_AMOUNT_DECIMAL_TYPE)


def _count_delta(exit_event: int) -> Column:
    """Return +1 when a transaction enters the window and -1 when it leaves."""
    return F.when(F.col("event") == _ENTERS, 1).when(F.col("event") == exit_event, -1)
