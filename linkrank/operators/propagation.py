"""Minimum-label propagation, used to compute connected components and distances."""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from linkrank.plans.checkpoints import iterate_until_converged
from linkrank.plans.links import IS_OWN, Links, own_value

# Link graphs have a small diameter, so labels usually converge before a shortcut's extra joins pay off.
_STEPS_BEFORE_SHORTCUTS = 15
_STEPS_BETWEEN_SHORTCUTS = 2


def previous_column_name(label: str) -> str:
    """Return the name of the column that holds a label's value from the previous step."""
    return f"previous_{label}"


def propagate_min_labels(
    links: Links,
    pages: DataFrame,
    message_exprs: Mapping[str, Column],
    shortcut: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Update each page's labels to the minimum of its own and incoming values until convergence.

    ``pages`` has ``id``, one numeric column per label, and any other numeric columns to preserve.
    ``message_exprs`` maps each label to the value an edge sends to its target, expressed over the
    edge's weights and its source's columns. Null messages are ignored. Only pages whose labels just
    decreased send messages. On high-diameter graphs, ``shortcut`` is periodically applied to the
    state to lower labels by other means.
    """
    has_changed = reduce(
        operator.or_,
        [~col(n).eqNullSafe(col(previous_column_name(n))) for n in message_exprs],
    )
    send = links.sender(has_changed)
    is_own = col(IS_OWN)
    agg_exprs = [
        *[
            F.min(when(is_own, col(n)).otherwise(message)).alias(n)
            for n, message in message_exprs.items()
        ],
        *[
            own_value(label).alias(previous_column_name(label))
            for label in message_exprs
        ],
        *[
            own_value(name).alias(name)
            for name in pages.columns
            if name not in ("id", *message_exprs)
        ],
    ]

    def step(state: DataFrame) -> DataFrame:
        return send(state).groupBy("id").agg(*agg_exprs)

    initial_state = pages.withColumns(
        {previous_column_name(label): lit(None).cast("long") for label in message_exprs}
    )
    max_initial_steps = None if shortcut is None else _STEPS_BEFORE_SHORTCUTS
    state, converged = iterate_until_converged(
        step, initial_state, has_changed, max_initial_steps
    )
    while not converged:
        state = shortcut(state)
        state, converged = iterate_until_converged(
            step, state, has_changed, _STEPS_BETWEEN_SHORTCUTS
        )
    return state.select(pages.columns)
