"""Split each round's route into consecutive vehicle runs using a parallel prefix scan.

Each run boundary depends on all preceding stops, but a large round must not be processed by a single task.
The route is therefore split into blocks, and each block is summarised as a mapping from every possible
incoming vehicle load to the outgoing state. Scanning those summaries is the same problem, smaller by a factor of
the block size. Solving it recursively gives each block its initial state, so all blocks can be scanned in parallel.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join

# Maps a vehicle state and a route step to the next state.
_StateTransition = Callable[[Column, Column], Column]


def assign_delivery_runs(
    stops: DataFrame, capacity: int, block_size: int = 1024
) -> DataFrame:
    """Group stops with ``n_packed`` > 0 into runs in ``stop_no`` order, returning one row per round and run.

    A stop is added to the current run if it fits within the capacity, and is never split across runs.
    """
    if capacity < 1 or block_size < 2:
        raise ValueError(
            "the capacity must be at least 1 and the block size at least 2"
        )
    steps = checkpoint(
        stops.filter("n_packed > 0").selectExpr(
            "round_id", "stop_no AS index", "n_packed AS step"
        )
    )
    max_index = steps.agg(F.max("index")).first()[0] or 0
    transition = partial(_advance_by_stop, capacity)
    steps_with_state = _with_previous_state(
        steps, transition, max_index, capacity, block_size
    )
    run_no = transition(F.col("state"), F.col("step")).run_no.alias("run_no")
    return steps_with_state.groupBy("round_id", run_no).agg(
        F.min("index").alias("first_stop"),
        F.max("index").alias("last_stop"),
        F.count("*").alias("n_stops"),
        F.sum("step").alias("n_lines"),
    )


def _with_previous_state(
    steps: DataFrame,
    transition: _StateTransition,
    max_index: int,
    capacity: int,
    block_size: int,
) -> DataFrame:
    """Add the vehicle's ``state`` before each ``step``, scanning each round's steps in ``index`` order."""
    blocks = steps.groupBy(
        "round_id", F.floor(F.col("index") / block_size).alias("block")
    ).agg(F.sort_array(F.collect_list(F.struct("index", "step"))).alias("steps"))
    # Start with a full vehicle so that the first stop begins run 1.
    initial_state = _state_struct(F.lit(capacity), F.lit(0))
    if max_index >= block_size:
        blocks = checkpoint(blocks)
        summaries = _summarise_blocks(blocks, transition, capacity)
        summaries_with_state = _with_previous_state(
            summaries, _advance_by_block, max_index // block_size, capacity, block_size
        )
        entry_states = summaries_with_state.selectExpr(
            "round_id", "index AS block", "state AS entry"
        )
        blocks = blocks.join(entry_states, ["round_id", "block"], "left")
        initial_state = F.coalesce("entry", initial_state)

    def append_next_state(states: Column, step: Column) -> Column:
        return F.concat(states, F.array(transition(F.element_at(states, -1), step)))

    states = F.slice(
        F.aggregate("steps.step", F.array(initial_state), append_next_state),
        1,
        F.size("steps"),
    )
    return blocks.select(
        "round_id", F.inline(F.arrays_zip("steps", states.alias("state")))
    ).select("round_id", "steps.*", "state")


def _summarise_blocks(
    blocks: DataFrame, transition: _StateTransition, capacity: int
) -> DataFrame:
    """Reduce each block of a multi-block round to a single step: its outgoing states indexed by incoming load."""
    multi_block_rounds = blocks.filter("block > 0").select("round_id").distinct()
    loads = F.sequence(F.lit(1), F.lit(capacity))
    outcomes = F.transform(
        loads,
        lambda load: F.aggregate(
            "steps.step", _state_struct(load, F.lit(0)), transition
        ),
    )
    return null_safe_join(blocks, multi_block_rounds, ["round_id"], "left_semi").select(
        "round_id", F.col("block").alias("index"), outcomes.alias("step")
    )


def _advance_by_stop(capacity: int, state: Column, n_lines: Column) -> Column:
    same_run = _state_struct(state.load + n_lines, state.run_no)
    next_run = _state_struct(F.least(n_lines, F.lit(capacity)), state.run_no + 1)
    return F.when(state.load + n_lines <= capacity, same_run).otherwise(next_run)


def _advance_by_block(state: Column, outcomes: Column) -> Column:
    outcome = F.element_at(outcomes, state.load)
    return _state_struct(outcome.load, state.run_no + outcome.run_no)


def _state_struct(load: Column, run_no: Column) -> Column:
    return F.struct(
        load.cast("int").alias("load"), run_no.cast("bigint").alias("run_no")
    )
