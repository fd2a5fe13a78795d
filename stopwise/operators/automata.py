"""Split ordered groups into segments using a finite-state machine.

Segmentation is sequential: whether a row starts a segment depends on all preceding rows. A normal-sized
group is collected into an array and folded. An oversized group is folded block by block. Each block is
first evaluated from every possible state, and composing those transitions gives its actual entry state,
so blocks can be processed in parallel.

A ``mark`` encodes a state and a cut count in a single integer: ``cuts * states + state``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by

from stopwise.operators.joins import lookup_join
from stopwise.operators.lineage import materialize
from stopwise.operators.ordered import BLOCK_COLUMN, OrderedGroups

# Composing transitions copies an array on every append, so limit the number of blocks chained at a time.
_MAX_CHAINED_BLOCKS = 2000


@dataclass(frozen=True)
class Automaton:
    """A finite-state machine. ``moves[symbol][state]`` gives the next state and whether the row starts a segment."""

    moves: Sequence[Sequence[tuple[int, bool]]]

    @property
    def states(self) -> int:
        """The number of states."""
        return len(self.moves[0])

    @property
    def table(self) -> str:
        """The transition table as a nested SQL array of marks."""
        rows = (
            ", ".join(str(cuts * self.states + state) for state, cuts in row)
            for row in self.moves
        )
        return f"array({', '.join(f'array({row})' for row in rows)})"


def cut(
    groups: OrderedGroups,
    automaton: Automaton,
    initial_state: str,
    fields: Sequence[str] = (),
    whole_from: int = 0,
    thin: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return one row per segment with its keys, zero-based ``piece_no``, final ``state`` and ``members``.

    The row that starts a segment is also the last member of the previous segment.

    Args:
        groups: Rows with a ``symbol`` column and no ties in the sort order.
        initial_state: SQL expression over the keys for the state before a group's first row.
        fields: Columns to include in each member, in addition to the order columns and ``symbol``.
        whole_from: Segments numbered below this value keep only their last member.
        thin: Limits the size of segments in split groups, which is otherwise unbounded. It receives the partial
            segments, one row per ``BLOCK_COLUMN`` value, and must reduce their ``members`` to a bounded number
            per segment. The segment also keeps its first and last members.
    """
    unsplit_df, blocks_df = _collect_groups(
        groups,
        ["symbol", *fields],
        f"{automaton.table}[member.symbol]",
        initial_state,
        automaton.states,
    )
    segments_df = _pieces(unsplit_df, groups.keys, automaton, whole_from)
    if blocks_df is None:
        return segments_df
    partial_segments_df = _pieces(
        blocks_df, [*groups.keys, BLOCK_COLUMN], automaton, whole_from
    )
    members_sql = f"flatten(collect_list(IF(piece_no >= {whole_from} AND size(members) > 0, members, NULL)))"
    endpoints_sql = (
        f"IF(piece_no >= {whole_from}, array(min(first), max(last)), array(max(last)))"
    )
    merged_segments_df = (
        thin(
            partial_segments_df.selectExpr(
                "*", "members[0] AS first", "element_at(members, -1) AS last"
            )
        )
        .groupBy(*groups.keys, "piece_no")
        .agg(
            max_by("state", BLOCK_COLUMN).alias("state"),
            expr(f"sort_array({members_sql} || {endpoints_sql}) AS members"),
        )
        .withColumn(
            "members",
            expr("filter(members, (member, i) -> i = 0 OR member != members[i - 1])"),
        )
    )
    return segments_df.unionByName(merged_segments_df)


def _collect_groups(
    groups: OrderedGroups,
    fields: Sequence[str],
    transitions_sql: str,
    initial_state: str,
    num_states: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Collect each unsplit group and each block of a split group into a row with ``members`` and an ``entry`` mark.

    ``transitions_sql`` evaluates to the array of marks that a ``member`` produces, indexed by current state.
    """
    members_agg = expr(
        f"sort_array(collect_list(struct({', '.join([*groups.order, *fields])}))) AS members"
    )
    unsplit_df = (
        groups.whole.groupBy(*groups.keys)
        .agg(members_agg)
        .selectExpr("*", f"bigint({initial_state}) AS entry")
    )
    if groups.split is None:
        return unsplit_df, None
    blocks_df = materialize(
        groups.split.groupBy(*groups.keys, BLOCK_COLUMN).agg(members_agg)
    )
    exit_mark_sql = f"aggregate(members, entry, (mark, member) -> {_transition_sql('mark', transitions_sql, num_states)})"
    transitions_df = blocks_df.selectExpr(
        *groups.keys,
        f"{BLOCK_COLUMN} AS block_no",
        f"transform(sequence(0L, {num_states - 1}), entry -> {exit_mark_sql}) AS moves",
    )
    block_groups = groups.of_blocks(transitions_df, _MAX_CHAINED_BLOCKS)
    return unsplit_df, lookup_join(
        blocks_df,
        _resolve_block_entry_states(block_groups, initial_state, num_states),
        [*groups.keys, BLOCK_COLUMN],
    )


def _resolve_block_entry_states(
    block_groups: OrderedGroups, initial_state: str, num_states: int
) -> DataFrame:
    """Compute each block's ``entry`` mark, treating the block as a single row with its own ``moves``."""
    unsplit_df, blocks_df = _collect_groups(
        block_groups, ["moves"], "member.moves", initial_state, num_states
    )
    collected_df = (
        unsplit_df
        if blocks_df is None
        else unsplit_df.unionByName(blocks_df.drop(BLOCK_COLUMN))
    )
    next_mark_sql = _transition_sql("element_at(marks, -1)", "member.moves", num_states)
    marks_sql = f"aggregate(members, array(entry), (marks, member) -> array_append(marks, {next_mark_sql}))"
    entries_sql = f"arrays_zip(members.block_no, slice({marks_sql}, 1, size(members)))"
    return collected_df.selectExpr(
        *block_groups.keys, f"inline({entries_sql}) AS ({BLOCK_COLUMN}, entry)"
    )


def _transition_sql(mark_sql: str, transitions_sql: str, num_states: int) -> str:
    return f"{mark_sql} - {mark_sql} % {num_states} + {transitions_sql}[int({mark_sql} % {num_states})]"


def _pieces(
    collected_df: DataFrame, keys: Sequence[str], automaton: Automaton, whole_from: int
) -> DataFrame:
    """Fold over each ``members`` array to find each boundary's index and preceding state, then split it there."""
    num_states = automaton.states
    transition_sql = f"{automaton.table}[members[place].symbol][fold.state]"

    def append_boundary_sql(index: str) -> str:
        return (
            f"array_append(fold.bounds, struct({index} AS place, fold.state AS state))"
        )

    boundaries_sql = f"""aggregate(
        sequence(0, size(members) - 1),
        struct(int(entry % {num_states}) AS state, array(struct(0 AS place, 0 AS state)) AS bounds),
        (fold, place) -> struct(
            {transition_sql} % {num_states} AS state, IF({transition_sql} < {num_states}, fold.bounds, {append_boundary_sql("place")}) AS bounds),
        fold -> {append_boundary_sql("size(members) - 1")})"""
    segment_no_sql = f"entry DIV {num_states} + i"
    start_index_sql = (
        f"IF({segment_no_sql} >= {whole_from}, bounds[i].place, bound.place)"
    )
    segments_sql = f"""transform(slice(bounds, 2, size(bounds)), (bound, i) -> struct(
        {segment_no_sql} AS piece_no,
        bound.state AS state,
        transform(sequence({start_index_sql}, bound.place), place -> members[place]) AS members))"""
    return collected_df.selectExpr("*", f"{boundaries_sql} AS bounds").selectExpr(
        *keys, f"inline({segments_sql})"
    )
